-- uses: readings
SELECT DISTINCT sample_id, server_name, tag_name, ts, CASE WHEN isfinite(value_num) THEN value_num END AS value_num, is_good
FROM readings SEMI JOIN (SELECT * FROM tag_catalog WHERE eng_unit = 'kW') USING (server_name, tag_name)
WHERE ts >= '2024-03-05 12:00:00' AND ts < '2024-03-10'
