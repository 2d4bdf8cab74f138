-- uses: points_by_second, pending_ranges, load_channel_lists
WITH needs AS (
    SELECT *, profile = 'tracker' AS is_tracker, to_minutes(if(profile = 'tracker', 1440, 10)) AS step,
           unnest(CASE WHEN profile = 'tracker' THEN ['StandardDeviationSample']
                       WHEN profile = 'wind' AND tag_role != 'state'
                           THEN ['TimeAverage2', 'Minimum2', 'Maximum2', 'StandardDeviationSample']
                       ELSE ['TimeAverage2'] END) AS aggregate_name
    FROM pending_ranges JOIN load_channel_lists USING (profile, plant_name, asset_name, tag_name) WHERE server_name IS NOT NULL
), absent AS (
    SELECT *, ts - step * row_number() OVER (
        PARTITION BY profile, plant_name, asset_name, tag_name, aggregate_name, range_start ORDER BY ts) AS run
    FROM (SELECT *, unnest(range(range_start, range_end, step)) AS ts FROM needs)
    ANTI JOIN points_by_second USING (server_name, tag_name, aggregate_name, is_tracker, ts)
)
SELECT profile, plant_name, asset_name, tag_name, aggregate_name, min(ts) AS fetch_start, max(ts + step) AS fetch_end,
       server_name, count(*) AS n_buckets
FROM absent GROUP BY profile, plant_name, asset_name, tag_name, aggregate_name, server_name, range_start, run
