-- uses: readings
SELECT server_name, tag_name, ts::DATE AS sample_day, count(*) AS n_rows,
       min(ts) AS first_ts, first(sample_id ORDER BY ts, sample_id) AS first_sample_id,
       max(ts) AS last_ts, first(sample_id ORDER BY ts DESC, sample_id) AS last_sample_id
FROM readings GROUP BY ALL
