-- uses: export_statistics
SELECT plant_name, tag_name, bucket_ts, time_std AS export_value FROM export_statistics WHERE profile = 'tracker'
