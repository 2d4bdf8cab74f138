-- uses: detect_header
WITH cells AS (
    SELECT *, CASE WHEN heading = 'Tracker Position Tags' THEN replace(cell_text, '\', '') ELSE cell_text END AS typed,
           nullif(regexp_replace(typed, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), '') AS bare
    FROM sheet_cells JOIN detect_header USING (workbook_id, sheet_name, col_no)
    WHERE sheet_name != 'Channel_Tags' AND row_no > header_row_no
), lines AS (
    SELECT workbook_id, sheet_name, row_no,
           max(bare) FILTER (heading = 'PlantName') AS plant, max(bare) FILTER (heading = 'PI Server Name') AS server,
           max(bare) FILTER (heading = 'Plant Start (COD)') AS plant_start,
           max(bare) FILTER (heading = 'Inverter Name') AS asset_name, max(bare) FILTER (heading LIKE '% Tags') AS tag_name
    FROM cells GROUP BY ALL
)
SELECT workbook_id, sheet_name, row_no, last_value(plant IGNORE NULLS) OVER sheet AS plant_name,
       last_value(server IGNORE NULLS) OVER sheet AS server_name, plant_start, asset_name, tag_name
FROM lines WINDOW sheet AS (PARTITION BY workbook_id, sheet_name ORDER BY row_no)
QUALIFY tag_name IS NOT NULL
