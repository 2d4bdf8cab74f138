-- uses: export_statistics, read_ledger
WITH exported AS (
    SELECT profile, plant_name, tag_name, max(bucket_ts) AS reached, sum(width)::BIGINT AS n_cells,
           sum(if(time_avg IS NULL, 0, width))::BIGINT AS n_values
    FROM (SELECT *, if(profile = 'wind' AND tag_role != 'state', 4, 1) AS width FROM export_statistics)
    WHERE profile IN ('solar', 'tracker', 'wind', 'storage')
    GROUP BY ALL
)
SELECT profile, plant_name, tag_name, greatest(last_upload_ts, reached) AS last_upload_ts,
       if(reached IS NULL, run_ts, TIMESTAMP '2024-03-12 06:00:00') AS run_ts,
       coalesce(n_cells, 0) AS n_cells, coalesce(n_values, 0) AS n_values
FROM read_ledger FULL JOIN exported USING (profile, plant_name, tag_name)
