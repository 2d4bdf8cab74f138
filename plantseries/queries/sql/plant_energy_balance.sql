-- uses: channel_statistics
SELECT *, CASE WHEN inverter_kwh > 0 THEN meter_kwh / inverter_kwh END AS meter_ratio
FROM (
    SELECT plant_name, bucket_ts::DATE AS sample_day,
           sum(avg_value * covered_seconds / 3600) FILTER (cell_pos = 0) AS meter_kwh,
           sum(avg_value * covered_seconds / 3600) FILTER (cell_pos = 3) AS inverter_kwh,
           count(*) FILTER (cell_pos = 3) AS n_inverters
    FROM channel_statistics WHERE profile = 'solar' AND cell_pos IN (0, 3) AND hours = 24 GROUP BY ALL
)
