SELECT a.*, count(r.asset_id) AS n_evidence, max(r.methane_level) AS peak_methane_level, count(r.asset_id) > 0 AS is_confirmed
FROM (SELECT DISTINCT alert_id, asset_id, raised_at FROM alert_history WHERE asset_id IS NOT NULL AND raised_at IS NOT NULL) a
LEFT JOIN (SELECT * FROM sensor_emissions WHERE alert_status IN ('WARNING', 'CRITICAL')) r
    ON r.asset_id = a.asset_id AND r."timestamp" BETWEEN a.raised_at - INTERVAL 900 SECONDS AND a.raised_at
GROUP BY ALL
