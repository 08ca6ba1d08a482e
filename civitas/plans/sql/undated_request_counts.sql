-- Landed rows without a creation time, per feed.
SELECT 'Graffiti' AS request_type, count(*) FILTER (WHERE CreatedAt IS NULL) AS undated_rows, count(*) AS total_rows
FROM graffiti_reports
UNION ALL
SELECT 'Pothole', count(*) FILTER (WHERE ITEM_DATE_CREATED IS NULL), count(*) FROM pothole_reports
