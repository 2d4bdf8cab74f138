-- uses: channel_statistics
SELECT *, position_std < plant_median_std / 2 AS is_stuck
FROM (
    SELECT plant_name, tag_name, bucket_ts::DATE AS sample_day, std_value AS position_std,
           median(std_value) OVER (PARTITION BY plant_name, bucket_ts) AS plant_median_std
    FROM channel_statistics WHERE profile = 'tracker' AND hours = 24
)
