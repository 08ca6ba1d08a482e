-- UTC creation date of each pothole report; before 1990 is no date.
SELECT OBJECTID::BIGINT AS objectid,
       CASE WHEN year(DATE '1970-01-01' + floor(ITEM_DATE_CREATED / 86400000)::INTEGER) >= 1990
            THEN DATE '1970-01-01' + floor(ITEM_DATE_CREATED / 86400000)::INTEGER END AS created_utc_date
FROM pothole_reports
