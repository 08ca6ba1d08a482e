-- Yearly valuation in millions and its running total of rounded years.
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
yearly AS (
    SELECT year(issue_date)::INTEGER AS year, count(*) AS permits,
           round(coalesce(sum(valuation), 0) / 1000000, 1) AS valuation_musd
    FROM permits WHERE issue_date IS NOT NULL GROUP BY ALL
)
SELECT year, permits, valuation_musd, round(sum(valuation_musd) OVER (ORDER BY year), 1) AS cumulative_musd
FROM yearly
