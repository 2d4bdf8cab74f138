-- Every channel with the name of the series it reads, if it has one.
-- uses: load_channel_lists, resolve_tags
SELECT * FROM load_channel_lists LEFT JOIN resolve_tags USING (server_name, tag_name)
