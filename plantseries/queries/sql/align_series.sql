-- uses: first_points
SELECT server_name, tag_name, ts,
       max(point_value) FILTER (aggregate_name = 'TimeAverage2') AS avg_value,
       max(point_value) FILTER (aggregate_name = 'Minimum2') AS min_value,
       max(point_value) FILTER (aggregate_name = 'Maximum2') AS max_value,
       max(point_value) FILTER (aggregate_name = 'StandardDeviationSample') AS std_value,
       count(*)::INT AS n_aggregates
FROM first_points WHERE aggregate_name IN ('TimeAverage2', 'Minimum2', 'Maximum2', 'StandardDeviationSample')
GROUP BY ALL
