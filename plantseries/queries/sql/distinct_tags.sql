-- uses: load_channel_lists
SELECT DISTINCT coalesce(server_name, '') AS server_name, tag_name FROM load_channel_lists
