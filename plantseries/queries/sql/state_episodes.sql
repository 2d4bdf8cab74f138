-- uses: counting_samples, state_series
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY server_name, tag_name ORDER BY ts)
              - row_number() OVER (PARTITION BY server_name, tag_name, good_text ORDER BY ts) AS island
    FROM counting_samples JOIN state_series USING (server_name, tag_name)
), episodes AS (
    SELECT server_name, tag_name, greatest(min(ts), TIMESTAMP '2024-03-04') AS episode_start,
           least(max(next_ts), TIMESTAMP '2024-03-12') AS episode_end, good_text AS state_name
    FROM numbered WHERE good_text IS NOT NULL GROUP BY server_name, tag_name, good_text, island
)
SELECT *, (epoch_us(episode_end) - epoch_us(episode_start)) / 1e6 AS duration_seconds
FROM episodes WHERE episode_end > episode_start
