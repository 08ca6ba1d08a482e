-- Every raw table loaded live, with its row count and the build time.
SELECT table_name, row_count, TIMESTAMPTZ '2026-10-01 12:00:00+00' AS built_at, false AS from_snapshot,
       NULL::TIMESTAMPTZ AS snapshot_as_of
FROM (SELECT 'neighborhoods' AS table_name, count(*) AS row_count FROM neighborhoods
UNION ALL SELECT 'crime_reports' AS table_name, count(*) AS row_count FROM crime_reports
UNION ALL SELECT 'graffiti_reports' AS table_name, count(*) AS row_count FROM graffiti_reports
UNION ALL SELECT 'pothole_reports' AS table_name, count(*) AS row_count FROM pothole_reports
UNION ALL SELECT 'building_permits' AS table_name, count(*) AS row_count FROM building_permits
UNION ALL SELECT 'food_inspections' AS table_name, count(*) AS row_count FROM food_inspections
UNION ALL SELECT 'air_samples' AS table_name, count(*) AS row_count FROM air_samples
UNION ALL SELECT 'weather_daily' AS table_name, count(*) AS row_count FROM weather_daily
UNION ALL SELECT 'street_trees' AS table_name, count(*) AS row_count FROM street_trees
UNION ALL SELECT 'rental_permits' AS table_name, count(*) AS row_count FROM rental_permits
UNION ALL SELECT 'transit_feed_lines' AS table_name, count(*) AS row_count FROM transit_feed_lines
UNION ALL SELECT 'gauge_payloads' AS table_name, count(*) AS row_count FROM gauge_payloads)
