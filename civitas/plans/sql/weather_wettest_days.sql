-- The 25 wettest days per station.
WITH weather AS (
    SELECT STATION AS station, CAST(DATE AS DATE) AS obs_date,
           TMAX / 10 * 9 / 5 + 32 AS tmax_f, TMIN / 10 * 9 / 5 + 32 AS tmin_f,
           PRCP / 10 / 25.4 AS precip_in, SNOW / 25.4 AS snow_in, SNWD / 25.4 AS snow_depth_in
    FROM weather_daily
    WHERE regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(DATE AS DATE) >= DATE '1938-04-01'
),
wettest AS (
    SELECT station, rank::INTEGER AS rank, obs_date, round(precip_in, 2) AS precip_in FROM (
        SELECT station, obs_date, precip_in,
               row_number() OVER (PARTITION BY station ORDER BY precip_in DESC, obs_date) AS rank
        FROM weather WHERE precip_in IS NOT NULL
    ) WHERE rank <= 25
)
SELECT * FROM wettest
