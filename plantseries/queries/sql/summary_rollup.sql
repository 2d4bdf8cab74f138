-- uses: period_statistics
SELECT resolution, server_name, tag_name, bucket_ts, covered_seconds, avg_value, std_value, min_value, max_value
FROM period_statistics JOIN (VALUES (6, '6h'), (24, '1d'), (96, '4d')) AS resolutions(hours, resolution) USING (hours)
