-- uses: load_channel_lists, read_tag_map
SELECT *, export_name != tag_name AS is_renamed,
       count(*) OVER (PARTITION BY profile, plant_name, asset_name, export_name) > 1 AS name_clash
FROM (
    SELECT c.profile, plant_name, asset_name, tag_name, coalesce(new_tag, tag_name) AS export_name
    FROM load_channel_lists c LEFT JOIN read_tag_map m ON c.profile = m.profile AND old_tag = tag_name AND m.profile != 'tracker'
)
