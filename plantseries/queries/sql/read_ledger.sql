WITH lines AS (
    SELECT profile, plant_name, tag_name,
           try_strptime(regexp_extract(last_upload_time, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS mark,
           try_strptime(regexp_extract(run_time, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS recorded
    FROM upload_ledger
)
SELECT profile, plant_name, tag_name, max(mark) AS last_upload_ts,
       first(recorded ORDER BY mark DESC, recorded DESC NULLS LAST) AS run_ts, count(*) AS n_lines
FROM lines WHERE plant_name != '' AND tag_name != '' AND mark IS NOT NULL GROUP BY ALL
