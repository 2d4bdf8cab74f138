-- uses: returned_series
SELECT request_id, server_name, aggregate_name, tag_name, ts AS gap_start, next_ts AS gap_end,
       (epoch_us(next_ts) - epoch_us(ts)) / 1e6 AS gap_seconds
FROM returned_series WHERE next_ts > ts + INTERVAL 10 MINUTE
