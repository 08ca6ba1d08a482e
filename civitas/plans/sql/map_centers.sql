-- Mean position per map layer.
WITH feats AS (
    SELECT ordinal, regexp_replace(name, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS name,
           CAST(json_extract(geometry_json, '$.rings') AS DOUBLE[][][]) AS rings
    FROM neighborhoods
),
ring_list AS (
    SELECT ordinal, name, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM feats
),
main_ring AS (
    SELECT ordinal, name, ring,
           row_number() OVER (PARTITION BY ordinal ORDER BY len(ring) DESC, ring_no) AS pick
    FROM ring_list WHERE len(ring) > 0
),
polys AS (
    SELECT ordinal::INTEGER AS ordinal, name, ring, len(ring)::INTEGER AS n_vertices,
           list_min(list_transform(ring, lambda v: v[1])) AS min_lon,
           list_max(list_transform(ring, lambda v: v[1])) AS max_lon,
           list_min(list_transform(ring, lambda v: v[2])) AS min_lat,
           list_max(list_transform(ring, lambda v: v[2])) AS max_lat
    FROM main_ring WHERE pick = 1 AND name IS NOT NULL AND name <> ''
),
crime AS (
    SELECT DISTINCT OBJECTID::BIGINT AS objectid, timezone('America/Los_Angeles', to_timestamp(floor(REPORTED_DATETIME / 1000)::BIGINT)) AS reported_at,
           CategoryName AS crime_against, OffenseGroupDescription AS offense_group, CrimeType AS crime_type,
           longitude, latitude
    FROM crime_reports
    WHERE REPORTED_DATETIME IS NOT NULL AND timezone('America/Los_Angeles', to_timestamp(floor(REPORTED_DATETIME / 1000)::BIGINT)) <= TIMESTAMP '2026-10-01 05:00:00'
),
permits AS (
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
trees AS (
    SELECT OBJECTID::BIGINT AS objectid, Common_name AS common_name, Genus AS genus, Genus_species AS species,
           Family AS family, Native AS native, Condition AS condition, DBH AS dbh_in, TreeHeight AS height_ft,
           Carbon_Storage_lb AS carbon_storage_lb, Stormwater_ft AS stormwater_cf,
           Total_Annual_Benefits AS annual_benefits_usd, longitude, latitude
    FROM street_trees
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY application_number, ivr_number ORDER BY page_no, row_no) AS pick
        FROM rental_permits
    ) WHERE pick = 1
),
rentals AS (
    SELECT application_number, ivr_number, address,
           CASE WHEN lower(permit_type) LIKE 'type a%' THEN 'Type A'
                WHEN lower(permit_type) LIKE 'type b%' THEN 'Type B'
                WHEN permit_type IS NULL THEN 'Other' ELSE permit_type END AS permit_type,
           permit_status,
           CASE WHEN regexp_full_match(issued_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  THEN CAST(try_strptime(issued_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(issued_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                  THEN CAST(try_strptime(issued_date, '%Y/%m/%d') AS DATE) END AS issued_date,
           CASE WHEN web_merc_x IS NOT NULL AND web_merc_y IS NOT NULL THEN web_merc_x / 20037508.34 * 180 END
             AS longitude,
           CASE WHEN web_merc_x IS NOT NULL AND web_merc_y IS NOT NULL
                THEN 180 / pi() * (2 * atan(exp(web_merc_y / 20037508.34 * pi())) - pi() / 2) END AS latitude
    FROM firsts
),
vertices AS (SELECT unnest(ring) AS v FROM polys)
SELECT 'neighborhoods' AS layer, avg(v[1]) AS center_lon, avg(v[2]) AS center_lat, count(*) AS n FROM vertices
UNION ALL SELECT 'crime', avg(longitude), avg(latitude), count(*) FROM crime
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
UNION ALL SELECT 'permits', avg(longitude), avg(latitude), count(*) FROM permits
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
UNION ALL SELECT 'trees', avg(longitude), avg(latitude), count(*) FROM trees
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
UNION ALL SELECT 'rentals', avg(longitude), avg(latitude), count(*) FROM rentals
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
