-- uses: delivery_gaps, late_sample_restatement, located_channels, label_statistics, rename_tags, counting_samples
WITH known AS (
    SELECT *, to_minutes(if(profile = 'tracker', 1440, 10)) AS step FROM located_channels
    WHERE point_id IS NOT NULL AND profile IN ('solar', 'tracker', 'wind', 'storage')
), reasons AS (
    SELECT profile, plant_name, asset_name, tag_name, bucket_ts, 'missing' AS reason
    FROM (
        SELECT *, unnest(range(gap_start, gap_end, step)) AS bucket_ts
        FROM known JOIN delivery_gaps USING (profile, plant_name, tag_name)
    ) JOIN read_ledger USING (profile, plant_name, tag_name)
    WHERE bucket_ts <= last_upload_ts AND bucket_ts + step <= gap_end
    UNION ALL
    SELECT profile, plant_name, asset_name, tag_name, bucket_ts, 'restated'
    FROM known JOIN late_sample_restatement USING (plant_name, tag_name) WHERE profile = 'solar'
), buckets AS (
    SELECT profile, plant_name, asset_name, tag_name, server_name, point_name, bucket_ts,
           bucket_ts + step AS bucket_end, min(reason) AS reason
    FROM reasons JOIN known USING (profile, plant_name, asset_name, tag_name) GROUP BY ALL
), pieces AS (
    SELECT b.*, v, epoch_us(least(next_ts, bucket_end)) - epoch_us(greatest(ts, bucket_ts)) AS d,
           v - min(v) OVER (PARTITION BY b.server_name, point_name, bucket_ts, bucket_end) AS rise
    FROM (SELECT DISTINCT server_name, point_name, bucket_ts, bucket_end FROM buckets) b
    JOIN counting_samples s ON s.server_name = b.server_name AND s.tag_name = point_name AND ts < bucket_end AND next_ts > bucket_ts
    WHERE v IS NOT NULL
), centred AS (
    SELECT *, rise - sum(rise * d) OVER bucket / sum(d) OVER bucket AS distance
    FROM pieces WINDOW bucket AS (PARTITION BY server_name, point_name, bucket_ts, bucket_end)
), statistics AS (
    SELECT server_name, point_name, bucket_ts, bucket_end, sum(v * d) / sum(d) AS time_avg, min(v) AS time_min,
           max(v) AS time_max, sqrt(sum(d * distance * distance) / sum(d)) AS time_std
    FROM centred GROUP BY ALL
), headings AS (
    SELECT 'wind' AS profile, plant_name, asset_name, tag_name, statistic, column_name FROM label_statistics
    UNION ALL
    SELECT profile, plant_name, asset_name, tag_name, if(profile = 'tracker', 'StD', 'Avg'), export_name
    FROM rename_tags WHERE profile != 'wind'
)
SELECT profile, plant_name, asset_name, tag_name, statistic, bucket_ts, reason, column_name,
       CASE statistic WHEN 'Avg' THEN time_avg WHEN 'Min' THEN time_min WHEN 'Max' THEN time_max ELSE time_std END AS export_value
FROM buckets JOIN headings USING (profile, plant_name, asset_name, tag_name)
LEFT JOIN statistics USING (server_name, point_name, bucket_ts, bucket_end)
