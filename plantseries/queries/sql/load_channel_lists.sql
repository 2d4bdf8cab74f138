-- uses: unpivot_tags, plant_attributes
WITH first_places AS (
    SELECT * FROM unpivot_tags JOIN plant_attributes USING (profile, plant_name)
    WHERE cell_pos IS NOT NULL AND tag_name IS DISTINCT FROM plant_tag
    QUALIFY row_number() OVER (PARTITION BY profile, plant_name, asset_name, tag_name ORDER BY cell_pos, row_id) = 1
)
SELECT profile, plant_name, asset_name, tag_name, server_name, cod,
       CASE WHEN profile = 'wind' AND cell_pos = 0 THEN 'state' ELSE 'measure' END AS tag_role, cell_pos,
       row_number() OVER (PARTITION BY profile, plant_name, asset_name ORDER BY cell_pos, row_id)::INT AS tag_order
FROM first_places
UNION ALL
SELECT profile, plant_name, 'PlantLevel', plant_tag, server_name, cod, 'plant', NULL, 1
FROM plant_attributes WHERE plant_tag IS NOT NULL
