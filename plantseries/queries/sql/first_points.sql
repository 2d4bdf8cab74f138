-- The first point per series, aggregate and time, across all requests.
-- uses: decode_pages
SELECT server_name, tag_name, aggregate_name, ts, first(point_value ORDER BY page_id, point_no) AS point_value
FROM decode_pages GROUP BY ALL
