-- uses: counting_samples, state_series
WITH grid AS (
    SELECT *, unnest(range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-12', INTERVAL 1 HOUR)) AS grid_ts
    FROM (SELECT DISTINCT server_name, tag_name FROM tag_samples) LEFT JOIN state_series USING (server_name, tag_name)
)
SELECT g.server_name, g.tag_name, grid_ts,
       CASE WHEN is_state OR next_v IS NULL OR next_v <= 0 THEN v
            ELSE v + (next_v - v) * (epoch_us(grid_ts) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts)) END AS value_num
FROM grid g ASOF JOIN counting_samples s ON g.server_name = s.server_name AND g.tag_name = s.tag_name AND grid_ts >= ts
WHERE v > 0
