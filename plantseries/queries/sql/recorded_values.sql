-- uses: counting_samples, state_series
SELECT unnest(['inside', 'outside', 'interpolated']) AS boundary_type, server_name, tag_name, ts, v AS value_num,
       false AS is_computed
FROM counting_samples WHERE ts >= '2024-03-07' AND ts < '2024-03-09'
UNION ALL
SELECT 'outside', server_name, tag_name, ts, v, false FROM counting_samples WHERE ts < '2024-03-07' AND next_ts >= '2024-03-07'
UNION ALL
SELECT 'outside', server_name, tag_name, ts, v, false FROM counting_samples WHERE ts >= '2024-03-09'
QUALIFY ts = min(ts) OVER (PARTITION BY server_name, tag_name)
UNION ALL
SELECT 'interpolated', server_name, tag_name, ts, v, false FROM counting_samples WHERE ts = '2024-03-09'
UNION ALL
SELECT 'interpolated', server_name, tag_name, edge,
       CASE WHEN is_state OR next_v IS NULL THEN v
            ELSE v + (next_v - v) * (epoch_us(edge) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts)) END, true
FROM counting_samples LEFT JOIN state_series USING (server_name, tag_name)
JOIN (VALUES (TIMESTAMP '2024-03-07'), (TIMESTAMP '2024-03-09')) AS edges(edge) ON ts < edge AND next_ts > edge
