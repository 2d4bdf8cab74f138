-- uses: distinct_tags, resolve_tags
SELECT * FROM distinct_tags EXCEPT SELECT server_name, tag_name FROM resolve_tags
