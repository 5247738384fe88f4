WITH homes AS (SELECT asset_id, min(site_id) AS site_id FROM asset GROUP BY asset_id),
events AS (
    SELECT 'reading' AS feed, site_id, "timestamp" AS happened_at, methane_level FROM sensor_emissions
    UNION ALL BY NAME
    SELECT 'alert' AS feed, site_id, raised_at AS happened_at, resolved_at
    FROM (SELECT DISTINCT * FROM alert_history) JOIN homes USING (asset_id)
    UNION ALL BY NAME
    SELECT 'valve' AS feed, site_id, changed_at AS happened_at, valve_id, compliance_status
    FROM valve_compliance_changes JOIN homes USING (asset_id)
    UNION ALL BY NAME
    SELECT 'job' AS feed, site_id, started_at AS happened_at, maintenance_type, cost
    FROM (SELECT DISTINCT * FROM maintenance_record) JOIN homes USING (asset_id)
)
SELECT date_trunc('month', happened_at) AS month, site_id,
       count(*) FILTER (feed = 'reading') AS n_readings, count(*) FILTER (methane_level > 100) AS n_over_limit,
       count(*) FILTER (feed = 'alert') AS n_alerts, count(*) FILTER (feed = 'alert' AND resolved_at IS NULL) AS n_open_alerts,
       count(DISTINCT valve_id) FILTER (compliance_status = 'NON_COMPLIANT') AS n_failed_valves,
       count(*) FILTER (maintenance_type = 'CORRECTIVE') AS n_corrective_jobs,
       coalesce(sum(cost), 0)::DECIMAL(22, 2) AS maintenance_cost
FROM events
WHERE site_id IS NOT NULL AND happened_at IS NOT NULL
GROUP BY 1, 2
