-- uses: load_channel_lists, resume_points
WITH assets AS (
    SELECT profile, plant_name, asset_name, server_name, cod, count(*) AS n_tags,
           count(*) - count(last_upload_ts) AS n_new_tags, frontier AS resume_ts
    FROM load_channel_lists JOIN resume_points USING (profile, plant_name, asset_name, tag_name) GROUP BY ALL
)
SELECT *,
       CASE WHEN resume_ts IS NOT NULL THEN n_tags * greatest(
           date_sub('minute', resume_ts, TIMESTAMP '2024-03-12') // if(profile = 'tracker', 1440, 10), 1) END AS pending_points,
       CASE WHEN cod IS NOT NULL THEN n_tags * greatest(date_sub('day', cod, TIMESTAMP '2024-03-12 06:00:00'), 0) END AS tag_days
FROM assets
