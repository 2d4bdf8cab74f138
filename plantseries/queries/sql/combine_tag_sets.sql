-- uses: resolve_tags, search_tags, point_settings
WITH removed AS (
    SELECT point_id FROM point_settings WHERE name = 'scan' AND value = '0'
), remaining AS (
    (SELECT point_id FROM resolve_tags UNION ALL SELECT point_id FROM search_tags) EXCEPT ALL SELECT point_id FROM removed
)
SELECT * FROM (
    SELECT point_id, server_name, tag_name,
           (SELECT count(*) FROM resolve_tags x WHERE x.point_id = c.point_id) AS n_listed,
           (SELECT count(*) FROM search_tags x WHERE x.point_id = c.point_id) AS n_added,
           (SELECT count(*) FROM remaining x WHERE x.point_id = c.point_id) AS n_entries,
           point_id NOT IN (SELECT point_id FROM removed) AS in_set
    FROM tag_catalog c
) WHERE n_listed + n_added > 0
