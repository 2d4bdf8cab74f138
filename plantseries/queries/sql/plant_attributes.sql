-- uses: fill_down, unpivot_tags
SELECT profile, plant_name, server_name, cod, plant_tag
FROM fill_down LEFT JOIN (
    SELECT profile, plant_name, arg_min(tag_name, row_id) AS plant_tag FROM unpivot_tags WHERE cell_pos IS NULL GROUP BY ALL
) USING (profile, plant_name)
QUALIFY row_id = min(row_id) OVER (PARTITION BY profile, plant_name)
