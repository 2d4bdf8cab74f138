-- uses: read_tag_map
WITH RECURSIVE walk(profile, origin, name, left_behind) AS (
    SELECT profile, old_tag, old_tag, []::VARCHAR[] FROM read_tag_map
    UNION ALL
    SELECT w.profile, origin, new_tag, list_append(left_behind, name)
    FROM walk w JOIN read_tag_map m ON w.profile = m.profile AND old_tag = name AND new_tag != name
    WHERE NOT list_contains(left_behind, name)
), ends AS (
    SELECT *, list_contains(left_behind, name) AS in_cycle FROM walk
    QUALIFY row_number() OVER (PARTITION BY profile, origin ORDER BY len(left_behind) DESC) = 1
)
SELECT profile, origin AS old_tag, CASE WHEN NOT in_cycle THEN name END AS final_tag,
       CASE WHEN NOT in_cycle THEN len(left_behind)::INT END AS n_steps, in_cycle
FROM ends
