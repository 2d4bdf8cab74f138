-- uses: counting_samples
SELECT server_name, tag_name, ts::DATE + INTERVAL 1 DAY AS bucket_end_ts, stddev_samp(rise) AS std_value
FROM (SELECT *, v - min(v) OVER (PARTITION BY server_name, tag_name, ts::DATE) AS rise FROM counting_samples)
WHERE v IS NOT NULL AND ts >= '2024-03-04' AND ts < '2024-03-12'
GROUP BY ALL
