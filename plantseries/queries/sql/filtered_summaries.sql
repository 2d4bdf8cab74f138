-- uses: counting_samples
SELECT server_name, tag_name, bucket_ts, sum(v * d) / sum(d) AS avg_value, min(v) AS min_value, max(v) AS max_value,
       sum(d) / 86400e6 AS passing_share
FROM (
    SELECT *, epoch_us(least(next_ts, bucket_ts + INTERVAL 1 DAY)) - epoch_us(greatest(ts, bucket_ts)) AS d
    FROM counting_samples JOIN range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-12', INTERVAL 1 DAY) AS buckets(bucket_ts)
      ON ts < bucket_ts + INTERVAL 1 DAY AND next_ts > bucket_ts
    WHERE v > 0
)
GROUP BY ALL
