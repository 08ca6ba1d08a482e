-- Means per station and calendar month over all years.
WITH weather AS (
    SELECT STATION AS station, CAST(DATE AS DATE) AS obs_date,
           TMAX / 10 * 9 / 5 + 32 AS tmax_f, TMIN / 10 * 9 / 5 + 32 AS tmin_f,
           PRCP / 10 / 25.4 AS precip_in, SNOW / 25.4 AS snow_in, SNWD / 25.4 AS snow_depth_in
    FROM weather_daily
    WHERE regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(DATE AS DATE) >= DATE '1938-04-01'
)
SELECT station, month(obs_date)::INTEGER AS month_num, monthname(min(obs_date)) AS month_name,
       round(avg(precip_in), 3) AS avg_precip_in,
       round(avg(CASE WHEN precip_in > 0.01 THEN 1.0 ELSE 0.0 END), 3) AS rainy_day_frac,
       round(avg(tmax_f), 1) AS avg_tmax_f, round(avg(tmin_f), 1) AS avg_tmin_f
FROM weather GROUP BY station, month(obs_date)
