-- One value per point and lower-cased attribute name; the last entry wins.
SELECT point_id, lower(entry.attr_name) AS name, last(entry.attr_value ORDER BY place) AS value
FROM (SELECT point_id, unnest(point_attributes) AS entry, generate_subscripts(point_attributes, 1) AS place FROM tag_catalog)
WHERE entry.attr_name IS NOT NULL
GROUP BY ALL
