-- uses: period_statistics
SELECT server_name, tag_name, bucket_ts, min_value, max_value FROM period_statistics WHERE hours = 6
