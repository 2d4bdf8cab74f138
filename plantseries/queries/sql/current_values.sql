-- uses: counting_samples
SELECT point_id, server_name, tag_name, ts, v AS value_num, good_text AS value_text, is_good
FROM tag_catalog LEFT JOIN (
    SELECT * FROM counting_samples QUALIFY ts = max(ts) OVER (PARTITION BY server_name, tag_name)
) USING (server_name, tag_name)
