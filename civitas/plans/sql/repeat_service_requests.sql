-- Requests of the same type within 50 m and the 30 days before each request.
WITH requests AS MATERIALIZED (SELECT request_type, request_id, created_at, longitude AS x, latitude AS y FROM {{service_requests_harmonize}}),
located AS MATERIALIZED (SELECT * FROM requests WHERE NOT isnan(x) AND NOT isnan(y) AND NOT (x = 0 AND y = 0)),
pairs AS (
    SELECT a.request_type, a.request_id, b.request_id AS earlier_id, b.created_at FROM located a JOIN located b
      ON a.request_type = b.request_type AND b.created_at < a.created_at AND b.created_at >= a.created_at - INTERVAL 720 HOUR
     AND b.y BETWEEN a.y - 0.001 AND a.y + 0.001
     AND 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(a.y - b.y) / 2), 2)
                                          + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(a.x - b.x) / 2), 2)))) <= 50
),
counted AS (
    SELECT request_type, request_id, count(*) AS n, first(earlier_id ORDER BY created_at, earlier_id) AS first_id
    FROM pairs GROUP BY ALL
)
SELECT r.request_type, r.request_id, CASE WHEN l.request_id IS NOT NULL THEN coalesce(c.n, 0) END AS earlier_requests,
       c.first_id AS first_request_id
FROM requests r LEFT JOIN located l USING (request_type, request_id) LEFT JOIN counted c USING (request_type, request_id)
