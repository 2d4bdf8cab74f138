-- uses: counting_samples
WITH passing AS (
    SELECT *, date_trunc('day', ts)::TIMESTAMP + INTERVAL 1 DAY AS bucket_end_ts
    FROM counting_samples WHERE v > 0 AND ts >= '2024-03-04' AND ts < '2024-03-12'
)
SELECT server_name, tag_name, bucket_end_ts, count(*) AS n_samples, avg(v) AS avg_value, min(v) AS min_value,
       max(v) AS max_value, stddev_samp(rise) AS std_value
FROM (SELECT *, v - min(v) OVER (PARTITION BY server_name, tag_name, bucket_end_ts) AS rise FROM passing)
GROUP BY ALL
