-- uses: period_statistics
SELECT server_name, tag_name, bucket_ts, avg_value, min_value, max_value, std_value, coalesce(coverage, 0) AS coverage
FROM (
    SELECT *, 2 AS hours, unnest(range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-12', INTERVAL 2 HOUR)) AS bucket_ts
    FROM (SELECT DISTINCT server_name, tag_name FROM tag_samples)
) LEFT JOIN period_statistics USING (server_name, tag_name, hours, bucket_ts)
