-- uses: counting_samples
SELECT server_name, tag_name, ts::DATE AS sample_day, sum(if(v < earlier, v, v - earlier)) AS energy_kwh,
       count(*) AS n_steps, count(*) FILTER (v < earlier) AS n_resets
FROM (
    SELECT *, lag(v) OVER (PARTITION BY server_name, tag_name ORDER BY ts) AS earlier
    FROM counting_samples SEMI JOIN (SELECT * FROM tag_catalog WHERE eng_unit = 'kWh') USING (server_name, tag_name)
    WHERE v IS NOT NULL
)
WHERE earlier IS NOT NULL GROUP BY ALL
