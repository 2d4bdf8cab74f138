-- uses: detect_header, extract_plant_blocks
WITH tags AS (
    SELECT workbook_id, plant_name, heading, heading_order, row_no,
           regexp_replace(cell_text, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS tag_name
    FROM sheet_cells JOIN detect_header USING (workbook_id, sheet_name, col_no) JOIN extract_plant_blocks USING (workbook_id)
    WHERE sheet_name = 'Channel_Tags' AND heading LIKE '% Tag' AND row_no > header_row_no
      AND row_no BETWEEN first_row_no AND last_row_no AND plant_name != '' AND tag_name != ''
    QUALIFY row_number() OVER (PARTITION BY workbook_id, plant_name, tag_name ORDER BY heading_order, row_no) = 1
), plants AS (
    SELECT * FROM extract_plant_blocks QUALIFY first_row_no = min(first_row_no) OVER (PARTITION BY workbook_id, plant_name)
)
SELECT workbook_id, plant_name, tag_name, server_name, cod, heading,
       row_number() OVER (PARTITION BY workbook_id, plant_name ORDER BY heading_order, row_no)::INT AS tag_order
FROM tags JOIN plants USING (workbook_id, plant_name)
