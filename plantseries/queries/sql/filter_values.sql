-- uses: counting_samples
SELECT server_name, tag_name, ts, CASE WHEN v > 100 THEN v END AS value_num, (v > 100) IS NOT TRUE AS is_filtered
FROM counting_samples QUALIFY max(v) OVER (PARTITION BY server_name, tag_name) > 100
