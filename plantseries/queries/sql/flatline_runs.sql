-- uses: counting_samples
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY server_name, tag_name ORDER BY ts)
              - row_number() OVER (PARTITION BY server_name, tag_name, v ORDER BY ts) AS island
    FROM counting_samples
    SEMI JOIN (SELECT * FROM tag_catalog WHERE point_type IN ('Float16', 'Float32', 'Float64')) USING (server_name, tag_name)
)
SELECT server_name, tag_name, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_samples, v AS value_num
FROM numbered WHERE v != 0 GROUP BY server_name, tag_name, v, island
HAVING n_samples >= 6 AND run_end >= run_start + INTERVAL 12 HOUR
