SELECT month,
       CASE grouping(location, site_id, asset_id) WHEN 7 THEN 'FLEET' WHEN 3 THEN 'LOCATION' WHEN 1 THEN 'SITE' ELSE 'ASSET' END AS level,
       location, site_id, asset_id, count(*) AS n_readings,
       avg(methane_level) AS avg_methane_level, avg(co2_level) AS avg_co2_level, avg(nox_level) AS avg_nox_level,
       count(*) FILTER (alert_status IN ('WARNING', 'CRITICAL')) AS total_alerts
FROM (SELECT *, date_trunc('month', "timestamp") AS month FROM {{enriched_sensor_emissions}})
GROUP BY month, ROLLUP (location, site_id, asset_id)
