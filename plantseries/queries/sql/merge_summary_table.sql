-- A row's first load is the earliest one since which its hour has been covered without a break.
-- uses: readings, time_weighted_avg
WITH seen AS (
    SELECT load_no, load_ts, server_name, tag_name, ts, v
    FROM readings JOIN (VALUES (1, TIMESTAMP '2024-03-08'), (2, TIMESTAMP '2024-03-10')) AS loads(load_no, load_ts)
      ON arrived_at < load_ts
    QUALIFY row_number() OVER (PARTITION BY load_no, server_name, tag_name, ts ORDER BY sample_id) = 1
), held AS (
    SELECT *, lead(ts, 1, load_ts) OVER (PARTITION BY load_no, server_name, tag_name ORDER BY ts) AS next_ts FROM seen
), stored AS (
    SELECT server_name, tag_name, bucket_ts, bool_or(load_no = 1) AS after_first, bool_or(load_no = 2) AS after_second
    FROM held JOIN range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-10', INTERVAL 1 HOUR) AS buckets(bucket_ts)
      ON ts < bucket_ts + INTERVAL 1 HOUR AND next_ts > bucket_ts
    WHERE v IS NOT NULL AND bucket_ts < load_ts
    GROUP BY ALL
)
SELECT server_name, tag_name, bucket_ts, avg_value, coverage,
       CASE WHEN after_first AND after_second THEN 1 WHEN after_second THEN 2 ELSE 3 END AS first_load
FROM time_weighted_avg LEFT JOIN stored USING (server_name, tag_name, bucket_ts)
