-- uses: screened_pages
WITH offered AS (
    SELECT server_name, tag_name, count(DISTINCT request_id) AS n_requests, min(fetched_at) AS first_seen_at,
           max(fetched_at) AS last_seen_at
    FROM (
        SELECT *, unnest(json_extract_string(body, '$.tags[*]')) AS tag_name
        FROM screened_pages WHERE endpoint = 'browse' AND reason IS NULL
    )
    WHERE tag_name IS NOT NULL GROUP BY ALL
)
SELECT *, EXISTS (FROM tag_catalog c WHERE c.server_name = o.server_name AND lower(c.tag_name) = lower(o.tag_name)) AS in_catalog
FROM offered o
