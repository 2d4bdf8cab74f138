-- uses: landed_points
SELECT * EXCLUDE (is_tracker, aggregate_interval) FROM landed_points WHERE NOT is_tracker
