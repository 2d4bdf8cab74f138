-- uses: period_statistics
SELECT server_name, tag_name, bucket_ts, avg_value, coverage FROM period_statistics WHERE hours = 1
