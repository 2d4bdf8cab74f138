-- uses: screened_pages
WITH RECURSIVE usable AS (
    SELECT request_id, page_id, sent_token, nullif(json_extract_string(body, '$.continuation'), '') AS continuation
    FROM screened_pages WHERE reason IS NULL
    QUALIFY page_id = min(page_id) OVER (PARTITION BY request_id, sent_token)
), walk(request_id, page_id, continuation, wanted) AS (
    SELECT request_id, page_id, continuation, []::VARCHAR[] FROM usable WHERE sent_token IS NULL
    UNION ALL
    SELECT p.request_id, p.page_id, p.continuation, list_append(wanted, sent_token)
    FROM walk w JOIN usable p ON p.request_id = w.request_id AND sent_token = w.continuation
    WHERE NOT list_contains(wanted, w.continuation)
)
SELECT request_id,
       CASE WHEN bool_or(page_id IS NOT NULL AND continuation IS NULL) THEN 'complete'
            WHEN bool_or(list_contains(wanted, continuation)) THEN 'loop' ELSE 'broken' END AS outcome,
       count(page_id) AS n_pages, arg_max(page_id, len(wanted)) AS last_page_id
FROM (SELECT DISTINCT request_id FROM api_pages) LEFT JOIN walk USING (request_id)
GROUP BY request_id
