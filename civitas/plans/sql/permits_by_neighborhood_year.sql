-- Issued permits, valuation and new units per neighborhood name and issue year.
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
pts AS (
    SELECT DISTINCT longitude AS x, latitude AS y FROM permits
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
stg_permits AS (SELECT p.*, h.hood_name FROM permits p LEFT JOIN hood h ON p.longitude = h.x AND p.latitude = h.y)
SELECT hood_name, year(issue_date)::INTEGER AS year, count(*) AS permit_count, sum(valuation) AS total_valuation,
       sum(new_units) AS total_new_units
FROM stg_permits WHERE issue_date IS NOT NULL GROUP BY ALL
