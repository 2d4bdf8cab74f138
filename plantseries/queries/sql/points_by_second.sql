-- The points of the intervals in use, each at its nearest second, ties to even.
-- uses: landed_points
SELECT * REPLACE (make_timestamp((epoch_us(ts) + 499999 + epoch_us(ts) // 1000000 % 2) // 1000000 * 1000000) AS ts)
FROM landed_points WHERE NOT is_tracker OR aggregate_interval = '1d'
