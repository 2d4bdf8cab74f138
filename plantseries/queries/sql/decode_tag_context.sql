-- uses: screened_pages
WITH items AS (
    SELECT server_name, fetched_at, page_id, generate_subscripts(list, 1) AS place, unnest(list) AS item
    FROM (
        SELECT *, json_transform(body, '{"data": [{"tagName": "VARCHAR", "tagContext": "MAP(VARCHAR, VARCHAR)"}]}').data AS list
        FROM screened_pages WHERE endpoint = 'context' AND reason IS NULL
    )
), newest AS (
    SELECT * FROM items WHERE item.tagName IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server_name, item.tagName ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
)
SELECT server_name, item.tagName AS tag_name, unnest(map_keys(item.tagContext)) AS context_key,
       unnest(map_values(item.tagContext)) AS context_value, fetched_at
FROM newest
