-- uses: counting_samples
SELECT server_name, tag_name, tested_at::DATE::TIMESTAMP AS bucket_ts, count(*) AS n_passing, avg(v) AS avg_value,
       min(v) AS min_value, max(v) AS max_value
FROM counting_samples JOIN range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-12', INTERVAL 30 MINUTE) AS clock(tested_at)
  ON ts <= tested_at AND next_ts > tested_at
WHERE v > 0
GROUP BY ALL
