-- Time-weighted statistics of the reporting period, for several bucket lengths in hours.
-- uses: counting_samples
WITH buckets AS (
    SELECT hours, bucket_ts, bucket_ts + to_hours(hours) AS bucket_end
    FROM (
        SELECT hours, unnest(range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-12', to_hours(hours))) AS bucket_ts
        FROM (SELECT unnest([1, 2, 6, 24, 96, 192]) AS hours)
    )
), pieces AS (
    SELECT server_name, tag_name, hours, bucket_ts, v,
           epoch_us(least(next_ts, bucket_end)) - epoch_us(greatest(ts, bucket_ts)) AS d,
           v - min(v) OVER (PARTITION BY server_name, tag_name, hours, bucket_ts) AS rise
    FROM counting_samples JOIN buckets ON ts < bucket_end AND next_ts > bucket_ts
    WHERE v IS NOT NULL
), centred AS (
    SELECT *, rise - sum(rise * d) OVER bucket / sum(d) OVER bucket AS distance
    FROM pieces WINDOW bucket AS (PARTITION BY server_name, tag_name, hours, bucket_ts)
)
SELECT server_name, tag_name, hours, bucket_ts, sum(v * d) / sum(d) AS avg_value, min(v) AS min_value,
       max(v) AS max_value, sqrt(sum(d * distance * distance) / sum(d)) AS std_value,
       sum(d) / 1e6 AS covered_seconds, sum(d) / (hours * 3600e6) AS coverage
FROM centred GROUP BY server_name, tag_name, hours, bucket_ts
