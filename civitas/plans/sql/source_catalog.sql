-- The source catalog in order with the row counts of the loaded tables.
WITH catalog(position, table_name, title, topic, grain, coverage) AS (VALUES
    (0, 'neighborhoods', 'Neighborhood boundaries', 'neighborhoods', 'one polygon feature', 'current'),
    (1, 'crime_reports', 'Reported offenses', 'crime', 'one report', 'trailing 12 months'),
    (2, 'graffiti_reports', 'Graffiti service requests', 'service_requests', 'one request', 'trailing 12 months'),
    (3, 'pothole_reports', 'Pothole service requests', 'service_requests', 'one request', 'trailing 12 months'),
    (4, 'building_permits', 'Building permits', 'permits', 'one permit', '2015 onward'),
    (5, 'food_inspections', 'Food and facility inspections', 'inspections', 'one inspection', 'trailing 6 months'),
    (6, 'air_samples', 'Daily air monitor summaries', 'air_quality', 'site, day, parameter, instrument', '2019 onward'),
    (7, 'weather_daily', 'Daily station weather', 'weather', 'station and day', 'full record'),
    (8, 'street_trees', 'Street tree inventory', 'trees', 'one tree', 'current'),
    (9, 'rental_permits', 'Short-term rental permits', 'rentals', 'one permit', 'current'),
    (10, 'transit_feed_lines', 'Transit schedule archives', 'transit', 'one archive line', 'current service'),
    (11, 'gauge_payloads', 'River gauge daily values', 'river', 'site and year', '1972 onward')
),
counts AS (
    SELECT 'neighborhoods' AS table_name, count(*) AS row_count FROM neighborhoods
    UNION ALL SELECT 'crime_reports', count(*) FROM crime_reports
    UNION ALL SELECT 'air_samples', count(*) FROM air_samples
)
SELECT c.position::INTEGER AS position, c.table_name, c.title, c.topic, c.grain, c.coverage, n.row_count
FROM catalog c LEFT JOIN counts n USING (table_name)
