-- Every pending bucket of every channel, with its statistics weighted by time and by event.
-- uses: file_members, counting_samples
WITH buckets AS (
    SELECT *, bucket_ts + step AS bucket_end
    FROM (SELECT *, unnest(range(window_start, window_end, step)) AS bucket_ts FROM file_members)
), pieces AS (
    SELECT b.*, v, ts >= bucket_ts AS is_inside, epoch_us(least(next_ts, bucket_end)) - epoch_us(greatest(ts, bucket_ts)) AS d,
           v - min(v) OVER (PARTITION BY b.server_name, point_name, bucket_ts, bucket_end) AS rise
    FROM (SELECT DISTINCT server_name, point_name, bucket_ts, bucket_end FROM buckets) b
    JOIN counting_samples s ON s.server_name = b.server_name AND s.tag_name = point_name AND ts < bucket_end AND next_ts > bucket_ts
    WHERE v IS NOT NULL
), centred AS (
    SELECT *, rise - sum(rise * d) OVER bucket / sum(d) OVER bucket AS distance,
           v - min(v) FILTER (is_inside) OVER bucket AS event_rise
    FROM pieces WINDOW bucket AS (PARTITION BY server_name, point_name, bucket_ts, bucket_end)
), statistics AS (
    SELECT server_name, point_name, bucket_ts, bucket_end, sum(v * d) / sum(d) AS time_avg, min(v) AS time_min,
           max(v) AS time_max, sqrt(sum(d * distance * distance) / sum(d)) AS time_std,
           avg(v) FILTER (is_inside) AS event_avg, min(v) FILTER (is_inside) AS event_min,
           max(v) FILTER (is_inside) AS event_max, stddev_samp(event_rise) FILTER (is_inside) AS event_std
    FROM centred GROUP BY ALL
)
SELECT * FROM buckets LEFT JOIN statistics USING (server_name, point_name, bucket_ts, bucket_end)
