WITH known(sheet_name, headings) AS (VALUES
    ('Channel_Tags', ['Inverter Group Name', 'DCCap (MW)', 'Revenue Power Tag', 'Revenue Energy Tag', 'Revenue Reactive Tag',
                      'Inverter Power Tag', 'Inverter Energy Tag', 'Inverter Reactive Tag']),
    ('Tracker_Tags', ['PlantName', 'PI Server Name', 'Plant Start (COD)', 'Inverter Name', 'Tracker Position Tags']),
    ('Storage_Tags', ['PlantName', 'PI Server Name', 'Plant Start (COD)', 'Storage Tags'])
), header AS (
    SELECT * FROM sheet_cells JOIN known USING (sheet_name) WHERE list_contains(headings, cell_text)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY workbook_id, sheet_name)
)
SELECT workbook_id, sheet_name, cell_text AS heading, row_no AS header_row_no, min(col_no) AS col_no,
       list_position(headings, cell_text) AS heading_order
FROM header GROUP BY ALL
