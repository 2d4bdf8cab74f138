-- uses: search_tags
SELECT search_id, point_id, replace('\\' || server_name || '\' || tag_name, '/', '\') AS full_path,
       string_split(full_path, '\')[-1] AS leaf_name,
       CASE WHEN count(DISTINCT server_name) OVER (PARTITION BY search_id) = 1 THEN tag_name
            ELSE server_name || '\' || tag_name END AS display_name
FROM search_tags
