-- uses: export_statistics, label_statistics
SELECT plant_name, asset_name, tag_name, statistic, bucket_ts, column_name,
       CASE statistic WHEN 'Avg' THEN time_avg WHEN 'Min' THEN time_min WHEN 'Max' THEN time_max ELSE time_std END AS export_value
FROM export_statistics JOIN label_statistics USING (plant_name, asset_name, tag_name) WHERE profile = 'wind'
