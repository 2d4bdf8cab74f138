-- The repaired web-historian points that fall into each channel's pending ranges.
-- uses: fill_gaps, load_channel_lists, pending_ranges
WITH rounded AS (
    SELECT *, make_timestamp((epoch_us(ts) + 499999 + epoch_us(ts) // 1000000 % 2) // 1000000 * 1000000) AS bucket_ts
    FROM fill_gaps JOIN (
        VALUES ('TimeAverage2', 'Avg'), ('Minimum2', 'Min'), ('Maximum2', 'Max'), ('StandardDeviationSample', 'StD')
    ) AS statistics(aggregate_name, statistic) USING (aggregate_name)
    QUALIFY row_number() OVER (PARTITION BY server_name, tag_name, statistic, bucket_ts ORDER BY is_filled, request_id, ts) = 1
)
SELECT profile, plant_name, asset_name, tag_name, statistic, bucket_ts, point_value AS export_value, is_filled
FROM load_channel_lists JOIN pending_ranges USING (profile, plant_name, asset_name, tag_name)
JOIN rounded USING (server_name, tag_name)
WHERE bucket_ts >= range_start AND bucket_ts < range_end
