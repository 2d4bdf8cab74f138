-- uses: load_channel_lists, channel_statistics
WITH hourly AS MATERIALIZED (
    SELECT plant_name, tag_name, cell_pos, tag_order, bucket_ts, avg_value
    FROM channel_statistics WHERE profile = 'solar' AND hours = 1
), first_meters AS (
    SELECT plant_name, min(tag_order) AS meter_order FROM load_channel_lists
    WHERE profile = 'solar' AND cell_pos = 0 GROUP BY ALL
), beside_meter AS (
    SELECT *, max(avg_value) FILTER (tag_order = meter_order) OVER (PARTITION BY plant_name, bucket_ts) AS x
    FROM hourly JOIN first_meters USING (plant_name)
)
SELECT plant_name, tag_name, count(*) AS n_hours, regr_slope(avg_value, x) AS slope, regr_intercept(avg_value, x) AS intercept,
       CASE WHEN max(avg_value) - min(avg_value) >= 0.001 THEN corr(avg_value, x) ** 2 END AS r_squared
FROM beside_meter WHERE cell_pos = 3 AND x > 10.05
GROUP BY plant_name, tag_name HAVING n_hours >= 12 AND max(x) - min(x) > 1
