-- What each plain wide file of hourly averages holds, without its path, which ends in a digest.
-- uses: time_weighted_avg
WITH tags AS (
    SELECT *, ((row_number() OVER (PARTITION BY server_name ORDER BY tag_name) - 1) // 500 + 1)::INT AS batch_no
    FROM (SELECT DISTINCT server_name, tag_name FROM tag_samples)
), fields AS (
    SELECT *, TIMESTAMP '2024-03-04' + to_hours(line) AS bucket_ts FROM (SELECT *, unnest(range(192)) AS line FROM tags)
)
SELECT server_name, batch_no, TIMESTAMP '2024-03-04' + to_hours(line // 48 * 48) AS window_start,
       count(DISTINCT tag_name) AS n_tags, min(tag_name) AS first_tag, max(tag_name) AS last_tag,
       count(DISTINCT line) AS n_rows, min(bucket_ts) AS first_ts, max(bucket_ts) AS last_ts,
       count(avg_value) AS n_values, min(avg_value) AS min_value, max(avg_value) AS max_value
FROM fields LEFT JOIN time_weighted_avg USING (server_name, tag_name, bucket_ts) GROUP BY ALL
