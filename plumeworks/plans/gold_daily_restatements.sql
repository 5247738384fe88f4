WITH states AS {{gold_daily_scheduled_refresh}}
SELECT n.date, n.asset_id, n.asset_name, n.asset_type, n.operational_status,
       if(o.date IS NULL, 'ADDED', 'RESTATED') AS change_type,
       o.measurement_count AS old_measurement_count, n.measurement_count AS new_measurement_count,
       o.critical_alerts AS old_critical_alerts, n.critical_alerts AS new_critical_alerts,
       o.avg_methane_level AS old_avg_methane_level, n.avg_methane_level AS new_avg_methane_level
FROM (SELECT * FROM states WHERE run_number = 3 AND date < '2024-03-01') n
LEFT JOIN (SELECT * FROM states WHERE run_number = 2) o
    ON o.date = n.date AND o.asset_id IS NOT DISTINCT FROM n.asset_id
   AND o.asset_name IS NOT DISTINCT FROM n.asset_name AND o.asset_type IS NOT DISTINCT FROM n.asset_type
   AND o.operational_status IS NOT DISTINCT FROM n.operational_status
WHERE o.measurement_count IS DISTINCT FROM n.measurement_count OR o.critical_alerts <> n.critical_alerts
   OR (o.avg_methane_level IS NULL) <> (n.avg_methane_level IS NULL)
   OR abs(o.avg_methane_level - n.avg_methane_level) > 1e-9
