-- The hours for which power is predicted, with a baseline: the median training power at the same whole wind speed.
-- uses: pivot_wide
WITH examples AS (
    SELECT *, floor(wind_speed_avg) AS bin, CASE WHEN bucket_ts < '2024-03-10' THEN power_avg END AS known_power
    FROM pivot_wide
    WHERE abs(state_avg - 1) <= 0.001 AND wind_speed_avg BETWEEN 0 AND 40 AND power_avg BETWEEN -100 AND 10000
)
SELECT plant_name, asset_name, bucket_ts, wind_speed_avg, power_avg, count(known_power) OVER turbine AS n_train,
       coalesce(median(known_power) OVER (PARTITION BY plant_name, asset_name, bin), median(known_power) OVER turbine) AS baseline
FROM examples WINDOW turbine AS (PARTITION BY plant_name, asset_name)
QUALIFY known_power IS NULL AND n_train >= 24
