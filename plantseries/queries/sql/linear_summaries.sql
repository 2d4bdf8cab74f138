-- uses: counting_samples, state_series
WITH lines AS (
    SELECT *, CASE WHEN is_state OR next_v IS NULL THEN 0 ELSE (next_v - v) / (epoch_us(next_ts) - epoch_us(ts)) END AS slope
    FROM counting_samples LEFT JOIN state_series USING (server_name, tag_name)
    WHERE v IS NOT NULL
), pieces AS (
    SELECT server_name, tag_name, bucket_ts + INTERVAL 2 HOUR AS bucket_end_ts,
           epoch_us(greatest(ts, bucket_ts)) - epoch_us(ts) AS since,
           epoch_us(least(next_ts, bucket_ts + INTERVAL 2 HOUR)) - epoch_us(ts) AS until,
           until - since AS d, v, slope, v + slope * since AS first_value,
           if(slope != 0 AND next_ts <= bucket_end_ts, next_v, v + slope * until) AS last_value,
           min(v) OVER (PARTITION BY server_name, tag_name, bucket_ts) AS base
    FROM lines JOIN range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-12', INTERVAL 2 HOUR) AS buckets(bucket_ts)
      ON ts < bucket_ts + INTERVAL 2 HOUR AND next_ts > bucket_ts
), ends AS (
    SELECT *, v - base + slope * since AS a, v - base + slope * until AS b FROM pieces
), centred AS (
    SELECT *, sum(d * (a + b) / 2) OVER bucket / sum(d) OVER bucket AS m
    FROM ends WINDOW bucket AS (PARTITION BY server_name, tag_name, bucket_end_ts)
)
SELECT server_name, tag_name, bucket_end_ts, max(base + m) AS avg_value,
       min(least(first_value, last_value)) AS min_value, max(greatest(first_value, last_value)) AS max_value,
       sqrt(sum(d * ((a - m) ** 2 + (a - m) * (b - m) + (b - m) ** 2) / 3) / sum(d)) AS std_value,
       sum(d) / 7200e6 AS coverage
FROM centred GROUP BY ALL
