-- Vertex mean of each polygon's ring, the closing vertex left out.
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
distinct_ring AS (
    SELECT ordinal, name,
           CASE WHEN len(ring) > 1 AND ring[1] = ring[len(ring)] THEN ring[1:len(ring) - 1] ELSE ring END AS ring
    FROM polys
)
SELECT ordinal, name, list_avg(list_transform(ring, lambda v: v[1])) AS centroid_lon,
       list_avg(list_transform(ring, lambda v: v[2])) AS centroid_lat, len(ring)::INTEGER AS n_points
FROM distinct_ring
