WITH shifts AS (
    SELECT DISTINCT shift_id, site_id, starts_at, ends_at, crew FROM {{roster_records}}
    WHERE site_id IS NOT NULL AND starts_at < ends_at
)
SELECT s.*, count(r.site_id) AS n_readings, count(*) FILTER (r.alert_status = 'CRITICAL') AS n_critical,
       avg(r.methane_level) AS avg_methane_level
FROM shifts s
LEFT JOIN sensor_emissions r ON r.site_id = s.site_id AND s.starts_at <= r."timestamp" AND r."timestamp" < s.ends_at
GROUP BY ALL
