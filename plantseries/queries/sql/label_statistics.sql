-- uses: load_channel_lists, read_tag_map
SELECT plant_name, asset_name, tag_name, tag_role, statistic,
       coalesce(suffixed.new_tag, coalesce(bare.new_tag, tag_name) || '_' || statistic) AS column_name
FROM (SELECT *, unnest(['Avg', 'Min', 'Max', 'StD']) AS statistic FROM load_channel_lists WHERE profile = 'wind')
LEFT JOIN read_tag_map suffixed ON suffixed.profile = 'wind' AND suffixed.old_tag = tag_name || '_' || statistic
LEFT JOIN read_tag_map bare ON bare.profile = 'wind' AND bare.old_tag = tag_name
WHERE tag_role != 'state' OR statistic = 'Avg'
