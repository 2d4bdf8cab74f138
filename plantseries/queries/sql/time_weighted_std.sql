-- uses: period_statistics
SELECT server_name, tag_name, bucket_ts, std_value FROM period_statistics WHERE hours = 24
