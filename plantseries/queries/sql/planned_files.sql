-- The file plan without its paths, which end in a digest.
-- uses: file_members
SELECT profile, plant_name, asset_name, range_start, batch_no, window_start, window_end, count(*) AS n_tags,
       arg_min(tag_name, tag_order) AS first_tag, arg_max(tag_name, tag_order) AS last_tag,
       len(range(window_start, window_end, step)) AS n_rows, file_stem
FROM file_members GROUP BY ALL
