-- Graffiti requests per resolution outcome.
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
harmonized AS (
    SELECT 'Graffiti' AS request_type,
           CASE WHEN Id = floor(Id) AND abs(Id) < 9e15 THEN CAST(Id::BIGINT AS VARCHAR) ELSE CAST(Id AS VARCHAR) END
             AS request_id,
           Status AS raw_status, CreatedAt AS created_ms, Graffiti_Status AS resolution_detail, longitude, latitude
    FROM graffiti_reports
    UNION ALL
    SELECT 'Pothole', CAST(ITEM_ID AS VARCHAR), ITEM_STATUS, ITEM_DATE_CREATED, NULL, longitude, latitude
    FROM pothole_reports
),
requests AS (
    SELECT request_type, request_id,
           CASE lower(regexp_replace(raw_status, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'))
             WHEN 'closed' THEN 'Closed' WHEN 'solved' THEN 'Closed'
             WHEN 'open' THEN 'Open' WHEN 'new' THEN 'Open' WHEN 'pending' THEN 'Open' WHEN 'in progress' THEN 'Open'
           END AS status,
           raw_status,
           CASE WHEN request_type <> 'Graffiti' THEN NULL
                WHEN coalesce(regexp_replace(resolution_detail, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '') = '' THEN 'Not recorded'
                WHEN lower(resolution_detail) LIKE '%cleaned by contractor%' THEN 'Cleaned by contractor'
                WHEN lower(resolution_detail) LIKE '%cleaned by pbot%' THEN 'Cleaned by PBOT'
                WHEN lower(resolution_detail) LIKE '%cleaned by property owner%' THEN 'Cleaned by property owner'
                WHEN lower(resolution_detail) LIKE '%referred%' THEN 'Referred to another agency'
                WHEN lower(resolution_detail) LIKE 'open%' OR lower(resolution_detail) LIKE 'pending%'
                  THEN 'Open / pending'
                WHEN lower(resolution_detail) LIKE '%solved%' THEN 'Solved (other)'
           END AS resolution,
           resolution_detail, timezone('America/Los_Angeles', to_timestamp(floor(created_ms / 1000)::BIGINT)) AS created_at, longitude, latitude
    FROM harmonized
    WHERE created_ms IS NOT NULL AND timezone('America/Los_Angeles', to_timestamp(floor(created_ms / 1000)::BIGINT)) <= TIMESTAMP '2026-10-01 05:00:00'
),
pts AS (
    SELECT DISTINCT longitude AS x, latitude AS y FROM requests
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
stg_requests AS (
    SELECT r.request_type, r.request_id, r.status, r.raw_status, r.resolution, r.resolution_detail, r.created_at,
           CAST(r.created_at AS DATE) AS created_date, r.longitude, r.latitude, h.hood_name
    FROM requests r LEFT JOIN hood h ON r.longitude = h.x AND r.latitude = h.y
)
SELECT resolution, count(*) AS request_count FROM stg_requests WHERE request_type = 'Graffiti' GROUP BY ALL
