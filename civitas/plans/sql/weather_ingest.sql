-- Station observations in imperial units from 1938-04-01.
WITH weather AS (
    SELECT STATION AS station, CAST(DATE AS DATE) AS obs_date,
           TMAX / 10 * 9 / 5 + 32 AS tmax_f, TMIN / 10 * 9 / 5 + 32 AS tmin_f,
           PRCP / 10 / 25.4 AS precip_in, SNOW / 25.4 AS snow_in, SNWD / 25.4 AS snow_depth_in
    FROM weather_daily
    WHERE regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(DATE AS DATE) >= DATE '1938-04-01'
)
SELECT * FROM weather
