-- Offenses per neighborhood, month and category now and as the build of 1 September 2026 had them.
WITH landed AS (SELECT DISTINCT OBJECTID AS id FROM crime_reports WHERE fetched_at <= TIMESTAMPTZ '2026-09-01 12:00:00+00'),
crime AS (
    SELECT c.*, l.id IS NOT NULL AND reported_at <= TIMESTAMP '2026-09-01 05:00:00' AS known
    FROM {{crime_ingest}} c LEFT JOIN landed l ON c.objectid = l.id
)
SELECT hood_name, CAST(date_trunc('month', reported_date) AS DATE) AS month, crime_against, count(*) AS offense_count,
       count(*) FILTER (known) AS previous_count, count(*) FILTER (NOT known) > 0 AS changed
FROM crime GROUP BY ALL
