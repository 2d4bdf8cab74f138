-- uses: listed_files, read_ledger
SELECT profile, plant_name, tag_name, if(change_kind = 'kept', last_upload_ts, offer) AS last_upload_ts,
       if(change_kind = 'kept', run_ts, TIMESTAMP '2024-03-12 06:00:00') AS run_ts, change_kind
FROM (
    SELECT *, CASE WHEN n_lines IS NULL THEN 'inserted' WHEN offer > last_upload_ts THEN 'updated' ELSE 'kept' END AS change_kind
    FROM read_ledger FULL JOIN (
        SELECT profile, plant_name, tag_name, max(last_ts) AS offer FROM listed_files WHERE tag_name != '' GROUP BY ALL
    ) USING (profile, plant_name, tag_name)
)
