-- One row per street address with what the permit, rental, food and housing feeds have there.
WITH facts AS (
    SELECT address, 'permit' AS kind, objectid::VARCHAR AS id, issue_date, NULL::BIGINT AS units FROM {{permits_ingest}}
    UNION ALL SELECT address, 'rental', application_number || '/' || ivr_number, NULL, NULL FROM {{rentals_ingest}}
    UNION ALL SELECT addressLine1, 'food', permitID, NULL, NULL FROM food_inspections WHERE programName = 'Food'
    UNION ALL SELECT property_address, 'housing', OBJECTID::VARCHAR, NULL, regulated_units::BIGINT FROM city_assets WHERE layer = 'housing_projects'
),
spaced AS (
    SELECT * REPLACE (lower(trim(regexp_replace(address, '[\s\p{Z}\x{1c}-\x{1f}\x{85}]+', ' ', 'g'))) AS address) FROM facts
)
SELECT address, count(*) FILTER (kind = 'permit') AS permits, max(issue_date) AS last_issue_date,
       count(*) FILTER (kind = 'rental') AS rentals, count(DISTINCT id) FILTER (kind = 'food') AS establishments,
       count(*) FILTER (kind = 'housing') AS housing_projects, sum(units)::BIGINT AS regulated_units
FROM spaced WHERE address <> '' GROUP BY address
