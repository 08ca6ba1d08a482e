-- Typical AQI per pollutant and the worst year by pollutant-days.
WITH kept AS (
    SELECT state_code, county_code, site_num, CAST(date_local AS DATE) AS obs_date, parameter_name, aqi
    FROM air_samples
    WHERE state_code = '41' AND county_code IN ('051', '067', '005')
      AND ((parameter_code = '88101' AND sample_duration IN ('24 HOUR', '24-HR BLK AVG'))
        OR (parameter_code = '44201' AND sample_duration = '8-HR RUN AVG BEGIN HOUR'))
),
air AS (
    SELECT state_code, county_code, site_num, obs_date, parameter_name,
           CASE WHEN lower(parameter_name) LIKE '%pm2.5%' THEN 'PM2.5'
                WHEN lower(parameter_name) LIKE '%ozone%' THEN 'Ozone' ELSE parameter_name END AS pollutant,
           CASE WHEN count(*) > count(aqi) THEN NULL ELSE max(aqi) END AS aqi
    FROM kept GROUP BY ALL
),
monthly AS (
    SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, pollutant, round(avg(aqi), 1) AS avg_aqi
    FROM air WHERE aqi IS NOT NULL GROUP BY ALL
),
daily AS (SELECT obs_date, pollutant, max(aqi) AS worst FROM air WHERE aqi IS NOT NULL GROUP BY ALL),
bad AS (SELECT year(obs_date) AS year, pollutant, count(*) FILTER (WHERE worst > 100) AS d FROM daily GROUP BY ALL),
worst AS (SELECT year, sum(d)::BIGINT AS days FROM bad GROUP BY ALL ORDER BY days DESC, year LIMIT 1)
SELECT m.pollutant, round(avg(m.avg_aqi)) AS mean_aqi, (SELECT year::INTEGER FROM worst) AS worst_year,
       (SELECT days FROM worst) AS worst_year_days
FROM monthly m GROUP BY m.pollutant
