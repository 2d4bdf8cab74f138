-- uses: listed_files, read_ledger
WITH files AS (
    SELECT *, last_ts > coalesce(last_upload_ts, '-infinity') AS is_open
    FROM read_ledger FULL JOIN (SELECT * FROM listed_files WHERE tag_name != '') USING (profile, plant_name, tag_name)
), failed_windows AS (
    SELECT profile, plant_name, tag_name, window_start FROM files WHERE is_open
    GROUP BY profile, plant_name, tag_name, window_start HAVING NOT bool_or(arrived)
), blocks AS (
    SELECT profile, plant_name, tag_name, min(window_start) AS blocked_at FROM failed_windows GROUP BY ALL
)
SELECT profile, plant_name, tag_name, files.last_upload_ts AS previous_ts,
       coalesce(max(last_ts) FILTER (is_open AND arrived AND window_start < coalesce(blocked_at, 'infinity')),
                files.last_upload_ts) AS last_upload_ts,
       blocked_at
FROM files LEFT JOIN blocks USING (profile, plant_name, tag_name)
GROUP BY profile, plant_name, tag_name, files.last_upload_ts, blocked_at
