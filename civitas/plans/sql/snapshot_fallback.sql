-- The crime, request and transit feed sets, all loaded live.
SELECT table_name, row_count, TIMESTAMPTZ '2026-10-01 12:00:00+00' AS built_at, false AS from_snapshot,
       NULL::TIMESTAMPTZ AS snapshot_as_of
FROM (SELECT 'crime_reports' AS table_name, count(*) AS row_count FROM crime_reports
UNION ALL SELECT 'graffiti_reports' AS table_name, count(*) AS row_count FROM graffiti_reports
UNION ALL SELECT 'pothole_reports' AS table_name, count(*) AS row_count FROM pothole_reports
UNION ALL SELECT 'transit_feed_lines' AS table_name, count(*) AS row_count FROM transit_feed_lines)
