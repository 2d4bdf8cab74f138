-- uses: counting_samples
WITH RECURSIVE passes(server_name, tag_name, n_rounds, n_values, v) AS (
    SELECT server_name, tag_name, 0, count(*) OVER (PARTITION BY server_name, tag_name), v
    FROM counting_samples WHERE v IS NOT NULL
    UNION ALL
    SELECT server_name, tag_name, n_rounds + 1, n_values, v
    FROM (
        SELECT *, min(v) OVER series < max(v) OVER series
                  AND abs(v - avg(v) OVER series) > 4 * stddev_samp(v) OVER series AS is_spike
        FROM passes WHERE n_rounds < 10 WINDOW series AS (PARTITION BY server_name, tag_name)
    )
    QUALIFY NOT is_spike AND bool_or(is_spike) OVER (PARTITION BY server_name, tag_name)
)
SELECT server_name, tag_name, n_rounds, count(*) AS n_kept, n_values - count(*) AS n_removed, avg(v) AS avg_value,
       stddev_samp(v) AS std_value, min(v) AS min_value, max(v) AS max_value
FROM passes GROUP BY server_name, tag_name, n_rounds, n_values
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY server_name, tag_name)
