-- uses: export_statistics
SELECT plant_name, asset_name, tag_name, bucket_ts, event_avg AS avg_value,
       if(tag_role = 'state', NULL, event_min) AS min_value, if(tag_role = 'state', NULL, event_max) AS max_value,
       if(tag_role = 'state', NULL, event_std) AS std_value
FROM export_statistics WHERE profile = 'wind'
