-- Where each channel of the block-layout lists resumes, and the series it reads.
-- uses: convert_block_channel_list, read_ledger
WITH channels AS (
    SELECT *, 'solar' AS profile FROM convert_block_channel_list
    QUALIFY workbook_id = min(workbook_id) OVER (PARTITION BY plant_name)
)
SELECT plant_name, l.tag_name, l.server_name, coalesce(last_upload_ts + INTERVAL 10 MINUTE, cod) AS range_start,
       arg_min(c.tag_name, point_id) AS point_name
FROM channels l LEFT JOIN read_ledger USING (profile, plant_name, tag_name)
JOIN tag_catalog c ON c.server_name = l.server_name AND lower(c.tag_name) = lower(l.tag_name)
GROUP BY ALL
