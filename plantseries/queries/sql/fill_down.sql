-- uses: typed_dates
SELECT * FROM (
    SELECT row_id, workbook_id, profile,
           last_value(nullif(regexp_replace(plant_name, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), '') IGNORE NULLS)
               OVER sheet AS plant_name,
           last_value(nullif(regexp_replace(server_name, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), '') IGNORE NULLS)
               OVER sheet AS server_name,
           CASE WHEN profile = 'wind' THEN last_value(cod IGNORE NULLS) OVER sheet ELSE cod END AS cod
    FROM channel_rows LEFT JOIN typed_dates ON typed = plant_start
    WINDOW sheet AS (PARTITION BY workbook_id, profile ORDER BY row_id)
) WHERE plant_name IS NOT NULL
