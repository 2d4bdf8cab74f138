SELECT search_id, point_id, c.server_name, tag_name
FROM tag_searches s JOIN tag_catalog c
  ON coalesce(s.server_name, '') IN ('', c.server_name)
 AND (coalesce(name_pattern, '') = ''
      OR lower(tag_name) LIKE replace(regexp_replace(lower(name_pattern), '([#%_])', '#\1', 'g'), '*', '%') ESCAPE '#')
 AND (coalesce(under_path, '') = '' OR starts_with(lower(tag_name), lower(under_path) || '.'))
 AND contains(lower(tag_name), lower(coalesce(search_text, '')))
