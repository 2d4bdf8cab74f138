-- uses: counting_samples
SELECT server_name, tag_name, bucket_ts, count(*) AS n_samples, avg(v) AS avg_value, min(v) AS min_value,
       max(v) AS max_value, stddev_samp(rise) AS std_value
FROM (
    SELECT *, v - min(v) OVER (PARTITION BY server_name, tag_name, bucket_ts) AS rise
    FROM (SELECT *, date_trunc('hour', ts) AS bucket_ts FROM counting_samples WHERE v IS NOT NULL)
)
GROUP BY ALL
