-- The exact counts that the sketches of active tags estimate.
-- uses: readings
WITH active AS (
    SELECT server_name, tag_name, ts::DATE AS active_day, count(*) AS n FROM readings WHERE v IS NOT NULL GROUP BY ALL
), days AS (
    SELECT server_name, active_day AS sample_day, sum(n)::BIGINT AS n_rows, count(*) AS active_tags FROM active GROUP BY ALL
)
SELECT days.*, count(DISTINCT tag_name) AS active_tags_5d
FROM days JOIN active USING (server_name) WHERE active_day BETWEEN sample_day - 4 AND sample_day GROUP BY ALL
