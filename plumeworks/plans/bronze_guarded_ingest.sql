WITH feeds(feed, n_rows, n_violations) AS (
    SELECT 'asset', count(*), count(*) FILTER (asset_id IS NULL) FROM asset
    UNION ALL SELECT 'shift_schedule', count(*), count(*) FILTER (NOT has_ids) FROM {{roster_records}}
    UNION ALL SELECT 'daily_weather', count(*), count(*) FILTER (site_id IS NULL) FROM daily_weather
    UNION ALL SELECT 'maintenance_record', count(*), count(*) FILTER (maintenance_id IS NULL OR asset_id IS NULL) FROM maintenance_record
    UNION ALL SELECT 'asset_config_changes', count(*), count(*) FILTER (config_id IS NULL OR asset_id IS NULL) FROM asset_config_changes
    UNION ALL SELECT 'valve_compliance_changes', count(*), count(*) FILTER (valve_id IS NULL OR asset_id IS NULL) FROM valve_compliance_changes
    UNION ALL SELECT 'alert_history', count(*), count(*) FILTER (alert_id IS NULL OR asset_id IS NULL) FROM alert_history
    UNION ALL SELECT 'gas_production', count(*), count(*) FILTER (production_id IS NULL OR site_id IS NULL) FROM gas_production
    UNION ALL SELECT 'inspectors', count(*), count(*) FILTER (NOT has_ids) FROM {{inspector_records}}
    UNION ALL SELECT 'calibration_records', count(*), count(*) FILTER (calibration_id IS NULL OR asset_id IS NULL) FROM calibration_records
    UNION ALL SELECT 'compliance_regulations', count(*), count(*) FILTER (regulation_id IS NULL) FROM compliance_regulations
)
SELECT 'bronze_' || feed AS dataset, n_rows, n_violations,
       if(n_violations > 0, 'FAILED', 'PUBLISHED') AS status,
       if(n_violations > 0, 0, n_rows) AS n_published
FROM feeds
