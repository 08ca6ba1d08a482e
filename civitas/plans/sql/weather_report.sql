-- Weather headlines per station.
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
),
wettest AS (
    SELECT station, rank::INTEGER AS rank, obs_date, round(precip_in, 2) AS precip_in FROM (
        SELECT station, obs_date, precip_in,
               row_number() OVER (PARTITION BY station ORDER BY precip_in DESC, obs_date) AS rank
        FROM weather WHERE precip_in IS NOT NULL
    ) WHERE rank <= 25
)
SELECT s.station, a.avg_rain_in, a.record_high_f, a.record_low_f, w.obs_date AS wettest_date,
       w.precip_in AS wettest_in
FROM (SELECT DISTINCT station FROM weather) s
LEFT JOIN (SELECT station, avg(total_precip_in) AS avg_rain_in, max(record_high_f) AS record_high_f,
                  min(record_low_f) AS record_low_f FROM annual GROUP BY ALL) a USING (station)
LEFT JOIN (SELECT * FROM wettest WHERE rank = 1) w USING (station)
