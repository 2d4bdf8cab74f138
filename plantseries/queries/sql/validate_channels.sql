-- uses: located_channels
SELECT profile, coalesce(server_name, '') AS server_name, tag_name, point_id IS NOT NULL AS tag_exists, count(*) AS n_channels
FROM located_channels GROUP BY ALL
