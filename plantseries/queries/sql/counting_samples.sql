-- The sample that counts for each series and time, with the one that follows it.
-- uses: readings
SELECT *, lead(ts, 1, TIMESTAMP '9999-01-01') OVER series AS next_ts, lead(v) OVER series AS next_v
FROM (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY server_name, tag_name, ts ORDER BY sample_id) = 1)
WINDOW series AS (PARTITION BY server_name, tag_name ORDER BY ts)
