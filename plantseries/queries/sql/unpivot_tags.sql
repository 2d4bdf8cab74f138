-- uses: fill_down
WITH cells AS (
    SELECT row_id, asset_name, generate_subscripts(tag_cells, 1) - 1 AS cell_pos, unnest(tag_cells) AS cell FROM channel_rows
    UNION ALL
    SELECT row_id, asset_name, NULL, plant_power_tag FROM channel_rows WHERE profile = 'wind'
), placed AS (
    SELECT row_id, cell_pos::INT AS cell_pos, profile, plant_name,
           CASE WHEN profile = 'wind' THEN coalesce(asset_name, '') ELSE '' END AS asset,
           CASE WHEN profile = 'tracker' THEN replace(cell, '\', '') ELSE cell END AS tag
    FROM cells JOIN fill_down USING (row_id)
)
SELECT row_id, cell_pos, profile, plant_name,
       regexp_replace(asset, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS asset_name,
       regexp_replace(tag, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS tag_name
FROM placed WHERE tag_name != ''
