-- uses: tag_paths, counting_samples, period_statistics
WITH found AS (
    SELECT search_id, point_id, full_path, eng_unit, point_type, server_name, tag_name
    FROM tag_paths JOIN tag_catalog USING (point_id)
), passing AS (
    SELECT found.*, ts, next_ts, if(v > 0, v, NULL) AS v, if(next_v > 0, next_v, NULL) AS next_v
    FROM found JOIN counting_samples USING (server_name, tag_name)
), recorded AS (
    SELECT search_id, point_id, ts, full_path, eng_unit, v FROM passing WHERE ts BETWEEN '2024-03-07' AND '2024-03-09'
    UNION ALL
    SELECT search_id, point_id, edge, full_path, eng_unit,
           CASE WHEN point_type = 'Digital' OR next_v IS NULL THEN v
                ELSE v + (next_v - v) * (epoch_us(edge) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts)) END
    FROM passing
    JOIN (VALUES (TIMESTAMP '2024-03-07'), (TIMESTAMP '2024-03-09')) AS edges(edge) ON ts < edge AND next_ts > edge
), buckets AS (
    SELECT *, 2 AS hours, unnest(range(TIMESTAMP '2024-03-07', TIMESTAMP '2024-03-09', INTERVAL 2 HOUR)) AS bucket_ts
    FROM found
)
SELECT search_id, point_id, 'RECORDED' AS value_kind, ts, full_path, eng_unit, v AS value_num, v IS NULL AS is_filtered
FROM recorded
UNION ALL
SELECT search_id, point_id, unnest(['AVERAGE', 'MINIMUM', 'MAXIMUM', 'STD_DEV']), bucket_ts, full_path, eng_unit,
       unnest([avg_value, min_value, max_value, std_value]), false
FROM buckets LEFT JOIN period_statistics USING (server_name, tag_name, hours, bucket_ts)
