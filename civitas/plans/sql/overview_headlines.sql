-- One headline number per topic.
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
pts AS (
    SELECT DISTINCT longitude AS x, latitude AS y FROM crime
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
),
cand AS (
    SELECT p.x, p.y, q.ordinal, q.name, q.ring FROM pts p JOIN polys q
      ON p.x BETWEEN q.min_lon AND q.max_lon AND p.y BETWEEN q.min_lat AND q.max_lat
),
edges AS (
    SELECT x, y, ordinal, name, ring[i][1] AS xi, ring[i][2] AS yi,
           ring[i % len(ring) + 1][1] AS xj, ring[i % len(ring) + 1][2] AS yj
    FROM (SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM cand)
),
inside AS (
    SELECT x, y, ordinal, name FROM edges GROUP BY x, y, ordinal, name
    HAVING sum(CASE WHEN (yi > y) <> (yj > y) AND x < (xj - xi) * (y - yi) / (yj - yi) + xi
                    THEN 1 ELSE 0 END) % 2 = 1
),
hood AS (SELECT x, y, arg_min(name, ordinal) AS hood_name FROM inside GROUP BY x, y),
stg_crime AS (
    SELECT c.objectid, c.reported_at, CAST(c.reported_at AS DATE) AS reported_date,
           hour(c.reported_at)::INTEGER AS reported_hour, dayname(c.reported_at) AS reported_weekday,
           c.crime_against, c.offense_group, c.crime_type, c.longitude, c.latitude, h.hood_name
    FROM crime c LEFT JOIN hood h ON c.longitude = h.x AND c.latitude = h.y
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
monthly AS (
    SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_month, count(*) AS permit_count,
           sum(valuation) AS total_valuation, round(avg(valuation)) AS avg_valuation,
           sum(new_units) AS total_new_units
    FROM permits WHERE issue_date IS NOT NULL GROUP BY ALL
),
kept AS (
    SELECT state_code, county_code, site_num, CAST(date_local AS DATE) AS obs_date, parameter_name, aqi
    FROM air_samples
    WHERE state_code = '41' AND county_code IN ('051', '067', '005')
      AND ((parameter_code = '88101' AND sample_duration IN ('24 HOUR', '24-HR BLK AVG'))
        OR (parameter_code = '44201' AND sample_duration = '8-HR RUN AVG BEGIN HOUR'))
),
air AS (
    SELECT state_code, county_code, site_num, obs_date, parameter_name,
           CASE WHEN lower(parameter_name) LIKE '%pm2.5%' THEN 'PM2.5'
                WHEN lower(parameter_name) LIKE '%ozone%' THEN 'Ozone' ELSE parameter_name END AS pollutant,
           CASE WHEN count(*) > count(aqi) THEN NULL ELSE max(aqi) END AS aqi
    FROM kept GROUP BY ALL
),
weather AS (
    SELECT STATION AS station, CAST(DATE AS DATE) AS obs_date,
           TMAX / 10 * 9 / 5 + 32 AS tmax_f, TMIN / 10 * 9 / 5 + 32 AS tmin_f,
           PRCP / 10 / 25.4 AS precip_in, SNOW / 25.4 AS snow_in, SNWD / 25.4 AS snow_depth_in
    FROM weather_daily
    WHERE regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(DATE AS DATE) >= DATE '1938-04-01'
),
annual AS (
    SELECT station, year(obs_date)::INTEGER AS year, round(sum(precip_in), 2) AS total_precip_in,
           count(*) FILTER (WHERE precip_in > 0.01) AS rainy_days,
           round(max(tmax_f), 1) AS record_high_f, round(min(tmin_f), 1) AS record_low_f
    FROM weather GROUP BY ALL HAVING count(*) > 350
),
trees AS (
    SELECT OBJECTID::BIGINT AS objectid, Common_name AS common_name, Genus AS genus, Genus_species AS species,
           Family AS family, Native AS native, Condition AS condition, DBH AS dbh_in, TreeHeight AS height_ft,
           Carbon_Storage_lb AS carbon_storage_lb, Stormwater_ft AS stormwater_cf,
           Total_Annual_Benefits AS annual_benefits_usd, longitude, latitude
    FROM street_trees
),
lines AS (
    SELECT feed_id, member, line_no, regexp_replace(line, '\r$', '') AS line FROM transit_feed_lines
),
parsed AS (
    SELECT feed_id, member, line_no, line,
           list_transform(
               regexp_extract_all((CASE WHEN line_no = 0 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END) || ',',
                                  '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN replace(f[2:length(f) - 1], '""', '"')
                              ELSE f END) AS fields
    FROM lines
),
hdr AS (
    SELECT feed_id, member, list_transform(fields, lambda h: regexp_replace(h, '^\x{FEFF}', '')) AS header
    FROM parsed WHERE line_no = 0
),
rec AS (
    SELECT p.feed_id, p.member, p.fields, h.header FROM parsed p
    JOIN hdr h ON p.feed_id = h.feed_id AND p.member = h.member
    WHERE p.line_no > 0 AND p.line <> ''
),
routes AS (
    SELECT feed_id, nullif(fields[list_position(header, 'route_id')], '') AS route_id, nullif(fields[list_position(header, 'route_short_name')], '') AS route_short_name,
           nullif(fields[list_position(header, 'route_long_name')], '') AS route_long_name, CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'route_type')], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(fields[list_position(header, 'route_type')], '') AS INTEGER) END AS route_type,
           CASE CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'route_type')], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(fields[list_position(header, 'route_type')], '') AS INTEGER) END WHEN 0 THEN 'MAX Light Rail' WHEN 1 THEN 'Subway'
                WHEN 2 THEN 'WES Commuter Rail' WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry' WHEN 5 THEN 'Streetcar'
                WHEN 6 THEN 'Aerial Tram' WHEN 7 THEN 'Funicular' ELSE 'Other' END AS mode,
           nullif(fields[list_position(header, 'route_color')], '') AS route_color
    FROM rec WHERE member = 'routes.txt'
),
air_monthly AS (
    SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, pollutant, round(avg(aqi), 1) AS avg_aqi
    FROM air WHERE aqi IS NOT NULL GROUP BY ALL
)
SELECT 'crime' AS topic, 'offenses reported' AS metric, CAST(count(*) AS DOUBLE) AS value FROM stg_crime
UNION ALL SELECT 'permits', 'permits issued', CAST(coalesce(sum(permit_count), 0) AS DOUBLE) FROM monthly
UNION ALL SELECT 'air_quality', 'mean monthly PM2.5 AQI', avg(avg_aqi) FROM air_monthly WHERE pollutant = 'PM2.5'
UNION ALL SELECT 'weather', 'mean yearly rain (in)', avg(total_precip_in) FROM annual
UNION ALL SELECT 'trees', 'street trees', CAST(count(*) AS DOUBLE) FROM trees
UNION ALL SELECT 'transit', 'routes', CAST(count(*) AS DOUBLE) FROM routes
