WITH shifts AS (
    SELECT DISTINCT site_id, starts_at, ends_at FROM {{roster_records}} WHERE site_id IS NOT NULL AND starts_at < ends_at
), spans AS (
    SELECT site_id, min("timestamp") AS opens, max("timestamp") + INTERVAL 1 MICROSECOND AS closes
    FROM sensor_emissions GROUP BY site_id
), openings AS (
    SELECT site_id, ends_at AS starts_at FROM shifts UNION SELECT site_id, opens FROM spans
), gaps AS (
    -- A gap opens with the site, or at a shift's end, unless a shift covers that moment.
    SELECT g.site_id, g.starts_at,
           least(closes, (SELECT min(n.starts_at) FROM shifts n WHERE n.site_id = g.site_id AND n.starts_at > g.starts_at)) AS ends_at
    FROM openings g JOIN spans p ON p.site_id = g.site_id AND opens <= g.starts_at AND g.starts_at < closes
    WHERE NOT EXISTS (FROM shifts o WHERE o.site_id = g.site_id AND o.starts_at <= g.starts_at AND g.starts_at < o.ends_at)
)
SELECT g.*, count(r.site_id) AS n_readings, count(*) FILTER (r.alert_status = 'CRITICAL') AS n_critical,
       avg(r.methane_level) AS avg_methane_level, (epoch_us(g.ends_at) - epoch_us(g.starts_at)) / 3.6e9 AS unstaffed_hours
FROM gaps g
LEFT JOIN sensor_emissions r ON r.site_id = g.site_id AND g.starts_at <= r."timestamp" AND r."timestamp" < g.ends_at
GROUP BY g.site_id, g.starts_at, g.ends_at
