-- The period's time-weighted statistics for every channel that has a series.
-- uses: located_channels, period_statistics
SELECT * FROM located_channels
JOIN (SELECT * EXCLUDE (tag_name), tag_name AS point_name FROM period_statistics) USING (server_name, point_name)
