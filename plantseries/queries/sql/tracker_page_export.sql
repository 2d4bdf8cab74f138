-- uses: points_by_second, pending_ranges, load_channel_lists
WITH points AS (
    SELECT *, max(ts) OVER (PARTITION BY request_id, server_name, tag_name) AS last_ts
    FROM points_by_second WHERE is_tracker AND aggregate_name = 'StandardDeviationSample'
), buckets AS (
    SELECT plant_name, tag_name, server_name, unnest(range(range_start, range_end, INTERVAL 24 HOUR)) AS bucket_ts
    FROM pending_ranges JOIN load_channel_lists USING (profile, plant_name, asset_name, tag_name) WHERE profile = 'tracker'
)
SELECT plant_name, tag_name, bucket_ts, point_value AS export_value, ts != bucket_ts AS is_filled
FROM buckets JOIN points USING (server_name, tag_name) WHERE bucket_ts BETWEEN ts AND last_ts
QUALIFY row_number() OVER (
    PARTITION BY plant_name, tag_name, bucket_ts ORDER BY ts != bucket_ts, request_id, ts DESC, page_id, point_no) = 1
