-- Rental permits, first copy per application and IVR number, positions in degrees.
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
)
SELECT * FROM rentals
