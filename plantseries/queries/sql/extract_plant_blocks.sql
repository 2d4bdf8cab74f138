-- uses: typed_dates
WITH cells AS (
    SELECT *, regexp_replace(cell_text, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS bare
    FROM sheet_cells WHERE sheet_name = 'Channel_Tags' AND row_no >= 2
), pairs AS (
    SELECT k.workbook_id, k.row_no, k.bare AS key, coalesce(v.bare, '') AS value, cod
    FROM cells k
    LEFT JOIN cells v ON k.workbook_id = v.workbook_id AND k.row_no = v.row_no AND v.col_no = 1
    LEFT JOIN typed_dates ON typed = v.cell_text
    WHERE k.col_no = 0
), blocks AS (
    SELECT workbook_id, row_no AS first_row_no, value AS plant_name,
           coalesce(lead(row_no) OVER (PARTITION BY workbook_id ORDER BY row_no) - 1, bottom) AS last_row_no
    FROM pairs JOIN (SELECT workbook_id, max(row_no) AS bottom FROM cells GROUP BY ALL) USING (workbook_id)
    WHERE key = 'PlantName'
)
SELECT workbook_id, first_row_no, last_row_no, plant_name,
       coalesce(last(value ORDER BY row_no) FILTER (key = 'PI Server Name'), '') AS server_name,
       last(cod ORDER BY row_no) FILTER (key = 'Plant Start (COD)') AS cod
FROM blocks JOIN pairs USING (workbook_id)
WHERE row_no BETWEEN first_row_no AND last_row_no
GROUP BY workbook_id, first_row_no, last_row_no, plant_name
HAVING NOT bool_or(key IN ('Plant meter unit', 'Inverter meter unit'))
