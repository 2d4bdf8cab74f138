-- Everything that one run of all profiles exports from landed pages.
-- uses: page_export, tracker_page_export, wind_page_export
SELECT profile, plant_name, '' AS asset_name, tag_name, 'Avg' AS statistic, bucket_ts, export_value FROM page_export
UNION ALL
SELECT 'tracker', plant_name, '', tag_name, 'StD', bucket_ts, export_value FROM tracker_page_export
UNION ALL
SELECT 'wind', plant_name, asset_name, tag_name, statistic, bucket_ts, export_value FROM wind_page_export
