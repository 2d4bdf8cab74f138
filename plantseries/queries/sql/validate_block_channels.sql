-- uses: convert_block_channel_list
SELECT workbook_id, server_name, tag_name,
       EXISTS (FROM tag_catalog c WHERE c.server_name = l.server_name AND lower(c.tag_name) = lower(l.tag_name)) AS tag_exists,
       n_plants
FROM (SELECT workbook_id, server_name, tag_name, count(DISTINCT plant_name) AS n_plants FROM convert_block_channel_list GROUP BY ALL) l
