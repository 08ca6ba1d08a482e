-- Complete years per station: rain total, rainy days, records.
WITH weather AS (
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
)
SELECT * FROM annual
