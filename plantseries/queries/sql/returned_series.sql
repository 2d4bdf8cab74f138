-- The first point per time in each series that a request returned, with the next time.
-- uses: decode_pages
SELECT *, lead(ts) OVER (PARTITION BY request_id, server_name, aggregate_name, tag_name ORDER BY ts) AS next_ts
FROM (
    SELECT request_id, server_name, coalesce(aggregate_name, '') AS aggregate_name, tag_name, ts,
           first(point_value ORDER BY page_id, point_no) AS point_value
    FROM decode_pages GROUP BY ALL
)
