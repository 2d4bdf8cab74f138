-- uses: period_statistics
WITH tags AS (
    SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY tag_name) - 1 AS place
    FROM (SELECT DISTINCT server_name, tag_name FROM tag_samples)
), fields AS (
    SELECT *, 6 AS hours, TIMESTAMP '2024-03-04' + to_hours(6 * line) AS bucket_ts FROM (SELECT *, unnest(range(32)) AS line FROM tags)
)
SELECT server_name, tag_name, bucket_ts, (place // 1000 + 1)::INT AS batch_no,
       TIMESTAMP '2024-03-04' + to_hours(line // 8 * 48) AS window_start, (line % 8 + 1)::INT AS line_no,
       (place % 1000 + 1)::INT AS col_no, avg_value
FROM fields LEFT JOIN period_statistics USING (server_name, tag_name, hours, bucket_ts)
