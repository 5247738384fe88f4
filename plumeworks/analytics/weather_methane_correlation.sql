WITH methane AS (
    SELECT site_id, "timestamp"::DATE AS weather_date, avg(methane_level) AS y FROM sensor_emissions GROUP BY ALL
), weather AS (
    SELECT site_id, weather_date, factor, avg(reported) AS x
    FROM daily_weather UNPIVOT (reported FOR factor IN (wind_speed, air_temperature, precipitation))
    GROUP BY ALL
)
SELECT site_id, factor, count(*) AS n_days,
       CASE WHEN count(*) >= 3 AND max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9 THEN corr(y, x) END AS correlation
FROM methane JOIN weather USING (site_id, weather_date)
WHERE y IS NOT NULL
GROUP BY site_id, factor
