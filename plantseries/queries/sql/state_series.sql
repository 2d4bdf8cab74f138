-- The series that hold states, which are never interpolated.
SELECT server_name, tag_name, true AS is_state FROM tag_catalog GROUP BY ALL HAVING arg_min(point_type, point_id) = 'Digital'
