-- uses: resolve_tags, point_settings
SELECT r.server_name, r.tag_name, point_id, eng_unit, short_descriptor, ext_descriptor,
       max(value) FILTER (name = 'span') AS attr_span, max(value) FILTER (name = 'zero') AS attr_zero,
       max(value) FILTER (name = 'scan') AS attr_scan, max(value) FILTER (name = 'pointsource') AS attr_pointsource,
       count(name)::INT AS n_attributes
FROM resolve_tags r JOIN tag_catalog USING (point_id) LEFT JOIN point_settings USING (point_id)
GROUP BY ALL
