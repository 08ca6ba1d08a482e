-- First page (100 rows) of the monthly permits mart with its row count.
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
monthly AS (
    SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_month, count(*) AS permit_count,
           sum(valuation) AS total_valuation, round(avg(valuation)) AS avg_valuation,
           sum(new_units) AS total_new_units
    FROM permits WHERE issue_date IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER () AS total_rows FROM monthly ORDER BY issue_month LIMIT 100 OFFSET 0
