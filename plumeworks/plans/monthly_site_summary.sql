-- The monthly site figures of whatever relation is named `enriched`.
SELECT date_trunc('month', "timestamp") AS month, site_id, site_name, site_type, location,
       avg(methane_level) AS avg_methane_level, avg(co2_level) AS avg_co2_level, avg(nox_level) AS avg_nox_level,
       count(*) AS total_measurements,
       count(*) FILTER (alert_status IN ('NORMAL', 'WARNING')) AS high_quality_measurements,
       count(*) FILTER (alert_status IN ('CRITICAL', 'WARNING')) AS total_alerts,
       avg(temperature) AS avg_temperature, avg(pressure) AS avg_pressure, avg(flow_rate) AS avg_flow_rate,
       (high_quality_measurements / total_measurements * 100)::VARCHAR::DECIMAL(5, 2) AS data_quality_percentage
FROM enriched
GROUP BY 1, 2, 3, 4, 5
