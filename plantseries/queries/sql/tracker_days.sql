-- The features by which tracker days are clustered.
-- uses: located_channels, counting_samples
SELECT plant_name, c.tag_name, ts::DATE AS sample_day, min(v) AS min_angle, max(v) AS max_angle, stddev_samp(v) AS std_angle
FROM located_channels c JOIN counting_samples s ON c.server_name = s.server_name AND point_name = s.tag_name
WHERE profile = 'tracker' AND v BETWEEN -90 AND 90
GROUP BY plant_name, c.tag_name, sample_day HAVING count(*) >= 4
