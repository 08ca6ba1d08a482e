-- Shade per crime choropleth polygon, scaled to the busiest.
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
counts AS (SELECT hood_name, count(*) AS n FROM stg_crime WHERE hood_name IS NOT NULL GROUP BY ALL),
choro AS (SELECT p.ordinal, p.name AS neighborhood, coalesce(c.n, 0)::BIGINT AS n
          FROM polys p LEFT JOIN counts c ON p.name = c.hood_name)
SELECT ordinal, neighborhood, n, sqrt(greatest(n, 0) / greatest(max(n) OVER (), 1)) AS shade FROM choro
