-- uses: validate_recent_data
SELECT if(grouping(r.server_name) = 1, 'fleet', 'server') AS report_level, coalesce(r.server_name, '') AS server_name,
       count(*) AS n_tags, count(*) FILTER (tag_exists) AS n_existing, count(*) FILTER (NOT tag_exists) AS n_missing,
       count(*) FILTER (tag_exists AND NOT has_recent_data) AS n_silent, count(*) FILTER (has_recent_data) AS n_active
FROM validate_recent_data r GROUP BY ROLLUP (r.server_name)
