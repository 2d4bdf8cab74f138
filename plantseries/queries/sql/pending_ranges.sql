-- uses: resume_points
WITH spans AS (
    SELECT *, 'regular' AS range_kind, frontier AS range_start, TIMESTAMP '2024-03-12' AS stop FROM resume_points
    UNION ALL
    SELECT *, 'backfill', own_start, least(frontier, TIMESTAMP '2024-03-12') FROM resume_points
    WHERE profile != 'storage' OR last_upload_ts IS NOT NULL
), counted AS (
    SELECT *, if(profile = 'tracker', 1440, 10)::BIGINT AS step,
           (epoch_us(stop) - epoch_us(range_start)) // (step * 60000000) AS n_buckets
    FROM spans
)
SELECT profile, plant_name, asset_name, tag_name, range_kind, range_start,
       range_start + to_minutes(n_buckets * step) AS range_end, n_buckets
FROM counted WHERE n_buckets > 0
