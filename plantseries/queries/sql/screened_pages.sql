-- uses: landed_pages
SELECT * EXCLUDE (is_tracker, aggregate_interval) FROM landed_pages WHERE NOT is_tracker
