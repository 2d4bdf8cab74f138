-- uses: pending_points, rename_tags
SELECT profile, plant_name, tag_name, bucket_ts, export_name AS column_name, export_value, is_filled
FROM pending_points JOIN rename_tags USING (profile, plant_name, asset_name, tag_name)
WHERE profile IN ('solar', 'storage') AND statistic = 'Avg'
