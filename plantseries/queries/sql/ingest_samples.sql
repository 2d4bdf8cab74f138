-- uses: readings
SELECT server_name, ts::DATE AS sample_day, count(*) AS n_received,
       count(*) FILTER (outcome = 'repeated') AS n_repeated, count(*) FILTER (outcome = 'unknown') AS n_unknown,
       count(*) FILTER (outcome = 'superseded') AS n_superseded, count(*) FILTER (outcome = 'stored') AS n_stored,
       count(v) FILTER (outcome = 'stored') AS n_usable, count(DISTINCT tag_name) FILTER (outcome = 'stored') AS n_series
FROM (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY sample_id) > 1 THEN 'repeated'
                   WHEN is_known IS NULL THEN 'unknown'
                   WHEN sample_id > min(sample_id) OVER (PARTITION BY server_name, tag_name, ts) THEN 'superseded'
                   ELSE 'stored' END AS outcome
    FROM readings
    LEFT JOIN (SELECT DISTINCT server_name, tag_name, true AS is_known FROM tag_catalog) USING (server_name, tag_name)
)
GROUP BY ALL
