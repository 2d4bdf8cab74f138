-- uses: returned_series
SELECT request_id, server_name, aggregate_name, tag_name, ts, point_value, false AS is_filled FROM returned_series
UNION ALL
SELECT request_id, server_name, aggregate_name, tag_name,
       make_timestamp(600000000 * unnest(range(
           (epoch_us(ts) + 299999999 + epoch_us(ts) // 600000000 % 2) // 600000000 + 1,
           (epoch_us(next_ts) + 299999999 + epoch_us(next_ts) // 600000000 % 2) // 600000000))),
       point_value, true
FROM returned_series WHERE next_ts > ts + INTERVAL 10 MINUTE
