-- uses: block_ranges, counting_samples, read_tag_map
WITH buckets AS (
    SELECT b.*, coalesce(new_tag, tag_name) AS column_name,
           unnest(generate_series(range_start, TIMESTAMP '2024-03-11 23:50:00', INTERVAL 10 MINUTE)) AS bucket_ts
    FROM block_ranges b LEFT JOIN read_tag_map ON profile = 'solar' AND old_tag = tag_name
), pieces AS (
    SELECT b.*, v, epoch_us(least(next_ts, bucket_ts + INTERVAL 10 MINUTE)) - epoch_us(greatest(ts, bucket_ts)) AS d
    FROM buckets b LEFT JOIN (SELECT * FROM counting_samples WHERE v IS NOT NULL) s
      ON s.server_name = b.server_name AND s.tag_name = point_name AND ts < bucket_ts + INTERVAL 10 MINUTE AND next_ts > bucket_ts
)
SELECT plant_name, tag_name, bucket_ts, column_name, sum(v * d) / sum(d) AS export_value FROM pieces GROUP BY ALL
