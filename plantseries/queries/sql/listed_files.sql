-- Each staged file that holds rows, once per tag that it lists, and whether it ever arrived.
SELECT profile, plant_name, unnest(tag_names) AS tag_name, make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(last_ts)) AS last_ts, file_id IN (SELECT file_id FROM upload_receipts WHERE delivered) AS arrived
FROM staged_files WHERE last_ts IS NOT NULL
