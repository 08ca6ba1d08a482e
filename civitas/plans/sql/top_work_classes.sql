-- The 15 work classes with the most permits.
WITH permits AS (
    SELECT DISTINCT OBJECTID::BIGINT AS objectid, FOLDERNUMB AS permit_number, STATUS AS status,
           NEWCLASS AS work_class, NEWTYPE AS structure_type, WORKDESC AS work_description,
           FOLDER_DES AS folder_description, NBRHOOD AS neighborhood, IS_ADU AS is_adu,
           VALUATION AS valuation, NEW_UNITS AS new_units,
           CASE WHEN regexp_full_match(SQFT, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN round(CAST(SQFT AS DECIMAL(38, 10)))::INTEGER END AS sqft,
           YEAR_::INTEGER AS permit_year, CAST(timezone('America/Los_Angeles', to_timestamp(floor(ISSUEDATE / 1000)::BIGINT)) AS DATE) AS issue_date, CAST(timezone('America/Los_Angeles', to_timestamp(floor(INDATE / 1000)::BIGINT)) AS DATE) AS intake_date,
           PROP_ADDRE AS address, longitude, latitude
    FROM building_permits
),
by_type AS (
    SELECT coalesce(work_class, 'Unknown') AS work_class, count(*) AS permit_count,
           sum(valuation) AS total_valuation, round(avg(valuation)) AS avg_valuation
    FROM permits GROUP BY ALL
)
SELECT rank::INTEGER AS rank, work_class, permit_count, total_valuation FROM (
    SELECT *, row_number() OVER (ORDER BY permit_count DESC, work_class) AS rank FROM by_type) WHERE rank <= 15
