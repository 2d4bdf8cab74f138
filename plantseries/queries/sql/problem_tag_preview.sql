-- uses: validate_recent_data
SELECT if(tag_exists, 'silent', 'missing') AS problem,
       row_number() OVER (PARTITION BY tag_exists ORDER BY tag_name, server_name)::INT AS list_no, server_name, tag_name,
       greatest(count(*) OVER (PARTITION BY tag_exists) - 20, 0) AS n_more
FROM validate_recent_data WHERE NOT has_recent_data QUALIFY list_no <= 20
