-- uses: counting_samples
SELECT server_name, tag_name, ts, pixel_no, v AS value_num,
       row_number() OVER (pixel ORDER BY ts) = 1 AS is_first, row_number() OVER (pixel ORDER BY ts DESC) = 1 AS is_last,
       row_number() OVER (pixel ORDER BY v, ts) = 1 AS is_min, row_number() OVER (pixel ORDER BY v DESC, ts) = 1 AS is_max
FROM (
    SELECT *, ((epoch_us(ts) - epoch_us(TIMESTAMP '2024-03-04')) // 7200000000)::INT AS pixel_no
    FROM counting_samples WHERE v IS NOT NULL AND ts >= '2024-03-04' AND ts < '2024-03-12'
)
WINDOW pixel AS (PARTITION BY server_name, tag_name, pixel_no)
QUALIFY is_first OR is_last OR is_min OR is_max
