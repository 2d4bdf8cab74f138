-- uses: readings
SELECT DISTINCT sample_id, point_type,
       CASE WHEN point_type IN ('Int16', 'Int32') THEN try_cast(trunc(v) AS BIGINT) END AS int_value,
       CASE WHEN point_type IN ('Float16', 'Float32', 'Float64') THEN v END AS float_value,
       CASE WHEN point_type IN ('Digital', 'String') THEN good_text END AS text_value,
       CASE WHEN point_type = 'Timestamp' AND regexp_full_match(good_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(good_text, '%Y-%m-%d %H:%M:%S') END AS time_value
FROM readings JOIN (
    SELECT server_name, tag_name, arg_min(point_type, point_id) AS point_type FROM tag_catalog GROUP BY ALL
) USING (server_name, tag_name)
