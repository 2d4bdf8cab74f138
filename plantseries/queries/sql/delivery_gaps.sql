-- A hole opens at the end of a span that no other span covers, and closes at the next start.
-- uses: listed_files, read_ledger
WITH spans AS (
    SELECT *, last_ts + to_minutes(if(profile = 'tracker', 1440, 10)) AS span_end
    FROM listed_files WHERE arrived AND tag_name IS NOT NULL AND span_end > window_start
), holes AS (
    SELECT profile, plant_name, tag_name, a.span_end AS gap_start, min(b.window_start) AS gap_end
    FROM spans a JOIN spans b USING (profile, plant_name, tag_name) WHERE b.span_end > a.span_end GROUP BY ALL
)
SELECT holes.*, coalesce(last_upload_ts >= gap_start, false) AS behind_mark
FROM holes LEFT JOIN read_ledger USING (profile, plant_name, tag_name) WHERE gap_end > gap_start
