-- uses: pending_points, label_statistics
SELECT plant_name, asset_name, tag_name, statistic, bucket_ts, column_name, export_value
FROM pending_points JOIN label_statistics USING (plant_name, asset_name, tag_name, statistic) WHERE profile = 'wind'
