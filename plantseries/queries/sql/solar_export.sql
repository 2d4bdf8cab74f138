-- uses: export_statistics, rename_tags
SELECT plant_name, tag_name, bucket_ts, export_name AS column_name, time_avg AS export_value
FROM export_statistics JOIN rename_tags USING (profile, plant_name, asset_name, tag_name) WHERE profile = 'solar'
