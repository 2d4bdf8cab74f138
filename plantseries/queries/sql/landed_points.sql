-- uses: landed_pages
WITH lists AS (
    SELECT page_id, request_id, server_name, aggregate_name, is_tracker, aggregate_interval,
           unnest(map_entries(json_transform(body, '{"data": "MAP(VARCHAR, JSON[])"}').data)) AS list
    FROM landed_pages WHERE endpoint = 'data' AND reason IS NULL
), points AS (
    SELECT * EXCLUDE (list), list.key AS tag_name, generate_subscripts(list.value, 1) - 1 AS point_no, unnest(list.value) AS point
    FROM lists
), fields AS (
    SELECT *,
           regexp_extract(json_extract_string(point, '$.t'),
                          '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):(\d\d))?$',
                          ['clock', 'fraction', 'sign', 'hh', 'mm']) AS f,
           try_cast(regexp_extract(json_extract_string(point, '$.v'),
                                   '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS number
    FROM points
)
SELECT page_id, tag_name, point_no::INT AS point_no, request_id, server_name, aggregate_name, is_tracker, aggregate_interval,
       try_strptime(f.clock, '%Y-%m-%dT%H:%M:%S') + to_microseconds(rpad(f.fraction, 6, '0')::INT)
           - to_minutes(coalesce(try_cast(f.sign || f.hh AS INT) * 60 + try_cast(f.sign || f.mm AS INT), 0)) AS ts,
       CASE WHEN isfinite(number) THEN number END AS point_value
FROM fields WHERE ts IS NOT NULL
