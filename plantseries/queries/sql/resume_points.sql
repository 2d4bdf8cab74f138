-- uses: load_channel_lists, read_ledger
SELECT profile, plant_name, asset_name, tag_name, last_upload_ts, coalesce(after_mark, cod) AS own_start,
       coalesce(max(after_mark) OVER (PARTITION BY profile, plant_name, asset_name), cod) AS frontier
FROM (
    SELECT *, last_upload_ts + to_minutes(if(profile = 'tracker', 1440, 10)) AS after_mark
    FROM load_channel_lists LEFT JOIN read_ledger USING (profile, plant_name, tag_name)
)
