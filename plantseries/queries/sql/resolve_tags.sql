-- uses: load_channel_lists
SELECT l.server_name, l.tag_name, min(point_id) AS point_id, arg_min(c.tag_name, point_id) AS point_name,
       arg_min(point_type, point_id) AS point_type, count(*) AS n_matches
FROM (SELECT DISTINCT server_name, tag_name FROM load_channel_lists) l
JOIN tag_catalog c ON l.server_name = c.server_name AND lower(l.tag_name) = lower(c.tag_name)
GROUP BY l.server_name, l.tag_name
