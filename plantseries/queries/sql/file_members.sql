-- Every pending channel that has a series, with each file that it goes into.
-- uses: pending_ranges, located_channels
WITH batched AS (
    SELECT *, row_number() OVER (PARTITION BY profile, plant_name, asset_name, range_start ORDER BY tag_order) - 1 AS place
    FROM pending_ranges JOIN located_channels USING (profile, plant_name, asset_name, tag_name)
), windows AS (
    SELECT *, (CASE profile WHEN 'wind' THEN 0 WHEN 'storage' THEN place // 500 ELSE place // 1000 END + 1)::INT AS batch_no,
           to_minutes(if(profile = 'tracker', 1440, 10)) AS step,
           unnest(range(range_start, range_end, INTERVAL 2 DAY)) AS window_start
    FROM batched WHERE point_id IS NOT NULL
)
SELECT *, least(window_start + INTERVAL 2 DAY, range_end) AS window_end,
       CASE profile
           WHEN 'storage' THEN printf('%sStorage-File%02d_%s', plant_name, batch_no, strftime(window_start, '%Y%m%d'))
           ELSE concat_ws('_', replace(plant_name, ' ', '_'),
                          CASE WHEN profile = 'wind' THEN if(asset_name = 'PlantLevel', 'Plant', asset_name) END,
                          strftime(window_start, '%Y%m%d_%H%M%S')) END AS file_stem
FROM windows
