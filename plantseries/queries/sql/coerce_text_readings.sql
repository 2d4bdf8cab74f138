SELECT DISTINCT sample_id, server_name, tag_name, CASE WHEN isfinite(number) THEN number END AS parsed_value
FROM (
    SELECT *, try_cast(regexp_extract(value_text, '^[\s\x0b]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\x0b]*$', 1) AS DOUBLE) AS number
    FROM tag_samples WHERE is_good AND value_num IS NULL AND value_text IS NOT NULL
)
