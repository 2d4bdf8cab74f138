-- uses: located_channels, read_ledger, readings, counting_samples
WITH channels AS (
    SELECT plant_name, tag_name AS listed, server_name, point_name AS tag_name, cod, last_upload_ts, run_ts
    FROM located_channels JOIN read_ledger USING (profile, plant_name, tag_name)
    WHERE profile = 'solar' AND run_ts IS NOT NULL
), as_sent AS (
    SELECT plant_name, listed, ts, first(v ORDER BY sample_id) AS sent
    FROM channels JOIN readings USING (server_name, tag_name) WHERE arrived_at <= run_ts GROUP BY ALL
), both_signals AS (
    SELECT * FROM (SELECT plant_name, listed, ts, next_ts, v FROM channels JOIN counting_samples USING (server_name, tag_name))
    ASOF LEFT JOIN as_sent USING (plant_name, listed, ts)
), buckets AS (
    SELECT plant_name, listed, unnest(generate_series(cod, last_upload_ts, INTERVAL 10 MINUTE)) AS bucket_ts FROM channels
), pieces AS (
    SELECT *, epoch_us(least(next_ts, bucket_ts + INTERVAL 10 MINUTE)) - epoch_us(greatest(ts, bucket_ts)) AS d
    FROM buckets JOIN both_signals USING (plant_name, listed) WHERE ts < bucket_ts + INTERVAL 10 MINUTE AND next_ts > bucket_ts
)
SELECT plant_name, listed AS tag_name, bucket_ts, sum(sent * d) / sum(d) FILTER (sent IS NOT NULL) AS sent_value,
       sum(v * d) / sum(d) FILTER (v IS NOT NULL) AS current_value
FROM pieces GROUP BY plant_name, listed, bucket_ts HAVING bool_or(sent IS DISTINCT FROM v)
