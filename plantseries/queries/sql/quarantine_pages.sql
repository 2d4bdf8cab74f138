-- uses: screened_pages
SELECT page_id, request_id, reason, status_code FROM screened_pages WHERE reason IS NOT NULL
