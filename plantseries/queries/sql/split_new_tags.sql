-- uses: load_channel_lists, read_ledger
SELECT profile, plant_name, tag_name,
       CASE WHEN is_listed IS NULL THEN 'retired' WHEN n_lines IS NULL THEN 'new' ELSE 'existing' END AS tag_status,
       last_upload_ts
FROM (SELECT DISTINCT profile, plant_name, tag_name, true AS is_listed FROM load_channel_lists)
FULL JOIN read_ledger USING (profile, plant_name, tag_name)
