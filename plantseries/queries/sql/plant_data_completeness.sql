-- uses: located_channels, period_statistics, counting_samples
WITH tag_days AS (
    SELECT *, unnest(range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-12', INTERVAL 1 DAY))::DATE AS sample_day
    FROM (SELECT DISTINCT profile, plant_name, tag_name, server_name, point_name FROM located_channels)
), covered AS (
    SELECT server_name, tag_name AS point_name, bucket_ts::DATE AS sample_day, coverage AS share
    FROM period_statistics WHERE hours = 24
), reporting AS (
    SELECT DISTINCT server_name, tag_name AS point_name, ts::DATE AS sample_day, true AS reports
    FROM counting_samples WHERE v IS NOT NULL
)
SELECT profile, plant_name, sample_day, count(*) AS n_tags, count(*) - count(tag_days.point_name) AS n_missing,
       count(reports) AS n_reporting, count(*) - count(share) AS n_uncovered, avg(coalesce(share, 0)) AS coverage
FROM tag_days LEFT JOIN covered USING (server_name, point_name, sample_day)
LEFT JOIN reporting USING (server_name, point_name, sample_day)
GROUP BY ALL
