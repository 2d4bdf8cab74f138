-- uses: readings, counting_samples
SELECT server_name, tag_name, ts, sample_id, CASE WHEN isfinite(value_num) THEN value_num END AS value_num, value_text,
       is_good, n_rows, n_versions
FROM counting_samples JOIN (
    SELECT server_name, tag_name, ts, count(*) AS n_rows, count(DISTINCT sample_id) AS n_versions FROM readings GROUP BY ALL
) USING (server_name, tag_name, ts)
