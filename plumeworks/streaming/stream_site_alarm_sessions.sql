WITH alarms AS (
    SELECT *, "timestamp" > lag("timestamp") OVER (PARTITION BY site_id ORDER BY "timestamp") + INTERVAL 1800 SECONDS AS opens
    FROM sensor_emissions
    WHERE site_id IS NOT NULL AND "timestamp" IS NOT NULL AND alert_status IN ('WARNING', 'CRITICAL')
)
SELECT site_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS n_readings,
       count(*) FILTER (alert_status = 'CRITICAL') AS n_critical, max(methane_level) AS peak_methane_level
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id ORDER BY "timestamp") AS burst FROM alarms)
GROUP BY site_id, burst
