-- uses: file_members
SELECT profile, plant_name, asset_name, tag_name, range_kind, batch_no, window_start, window_end, file_stem FROM file_members
