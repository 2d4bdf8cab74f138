-- Each distinct page of both page tables with its JSON body, and the reason why it is unusable, if it is.
WITH bodies AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           CASE WHEN json_valid(body_text) THEN body_text ELSE 'null' END AS body
    FROM (SELECT *, false AS is_tracker FROM api_pages UNION ALL BY NAME SELECT *, true AS is_tracker FROM tracker_pages)
)
SELECT *, json_extract_string(body, '$.statusCode') AS status_code,
       CASE WHEN regexp_full_match(coalesce(body_text, ''), '[\s\pZ\x0b\x85]*') THEN 'empty'
            WHEN json_type(body) != 'OBJECT' THEN 'malformed'
            WHEN status_code IS DISTINCT FROM 'Good' THEN 'bad_status'
            WHEN (CASE endpoint WHEN 'data' THEN json_type(body, '$.data') = 'OBJECT'
                                WHEN 'context' THEN json_type(body, '$.data') = 'ARRAY'
                                WHEN 'browse' THEN json_type(body, '$.tags') = 'ARRAY' END) IS NOT TRUE THEN 'no_payload'
       END AS reason
FROM bodies
