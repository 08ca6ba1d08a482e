-- Rental headlines with shares of the total.
WITH firsts AS (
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
rentals_map AS (
    SELECT application_number, ivr_number, address, coalesce(permit_type, 'Unknown') AS permit_type,
           coalesce(permit_status, 'Unknown') AS permit_status, issued_date, longitude, latitude,
           (longitude BETWEEN -124 AND -122) AND (latitude BETWEEN 45 AND 46) AS has_valid_point
    FROM rentals
),
sections AS (
    SELECT 'total' AS section, NULL::VARCHAR AS label, count(*) AS n FROM rentals_map
    UNION ALL SELECT 'active', 'Active', count(*) FILTER (WHERE permit_status = 'Active') FROM rentals_map
    UNION ALL SELECT 'type', permit_type, count(*) FROM rentals_map GROUP BY permit_type
    UNION ALL SELECT 'status', permit_status, count(*) FROM rentals_map GROUP BY permit_status
)
SELECT section, label, n::BIGINT AS n,
       CASE WHEN (SELECT count(*) FROM rentals_map) > 0
            THEN round(100.0 * n / (SELECT count(*) FROM rentals_map)) END AS share_pct
FROM sections
