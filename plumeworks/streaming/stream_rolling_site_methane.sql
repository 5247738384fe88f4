SELECT site_id, window_start, window_start + INTERVAL 3 HOURS AS window_end, count(*) AS n_readings,
       avg(methane_level) AS avg_methane_level, max(methane_level) AS max_methane_level,
       count(*) FILTER (alert_status IN ('WARNING', 'CRITICAL')) AS n_alerts
FROM (SELECT *, date_trunc('hour', "timestamp") - to_hours(unnest([0, 1, 2])) AS window_start FROM sensor_emissions)
WHERE site_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY site_id, window_start
