-- uses: turbine_channels, counting_samples
WITH pieces AS (
    SELECT plant_name, asset_name, cell_pos, bucket_ts::DATE AS sample_day, v, epoch_us(greatest(ts, bucket_ts)) AS since,
           epoch_us(least(next_ts, bucket_ts + INTERVAL 1 DAY)) AS until
    FROM turbine_channels JOIN counting_samples USING (server_name, tag_name)
    JOIN range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-12', INTERVAL 1 DAY) AS buckets(bucket_ts)
      ON ts < bucket_ts + INTERVAL 1 DAY AND next_ts > bucket_ts
    WHERE v IS NOT NULL
), states AS (
    SELECT plant_name, asset_name, sample_day, sum(until - since) / 3600e6 AS known_hours,
           sum(if(v = 1, until - since, 0)) / 3600e6 AS running_hours,
           sum(if(v IN (1, 2, 3), until - since, 0)) / sum(until - since) AS availability
    FROM pieces WHERE cell_pos = 0 GROUP BY ALL
), energy AS (
    SELECT plant_name, asset_name, sample_day,
           sum(p.v * (least(s.until, p.until) - greatest(s.since, p.since))) / 3600e6 AS running_kwh
    FROM pieces s JOIN pieces p USING (plant_name, asset_name, sample_day)
    WHERE s.cell_pos = 0 AND s.v = 1 AND p.cell_pos = 1 AND s.since < p.until AND p.since < s.until GROUP BY ALL
)
SELECT * FROM states LEFT JOIN energy USING (plant_name, asset_name, sample_day)
