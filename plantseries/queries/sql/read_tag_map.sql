SELECT profile, old_tag, arg_max(new_tag, line_id) AS new_tag, max(line_id) AS line_id, count(*) AS n_lines
FROM tag_map WHERE old_tag != '' AND tag_map.new_tag != '' GROUP BY profile, old_tag
