-- uses: turbine_channels, time_weighted_avg
SELECT plant_name, asset_name, bucket_ts, max(avg_value) FILTER (cell_pos = 0) AS state_avg,
       max(avg_value) FILTER (cell_pos = 1) AS power_avg, max(avg_value) FILTER (cell_pos = 2) AS wind_speed_avg,
       max(avg_value) FILTER (cell_pos = 3) AS rotor_speed_avg, max(avg_value) FILTER (cell_pos = 4) AS gear_temp_avg
FROM (SELECT *, unnest(range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-12', INTERVAL 1 HOUR)) AS bucket_ts FROM turbine_channels)
LEFT JOIN time_weighted_avg USING (server_name, tag_name, bucket_ts)
GROUP BY ALL
