WITH critical AS (
    SELECT emission_id, asset_id, site_id, "timestamp", methane_level FROM sensor_emissions
    WHERE alert_status = 'CRITICAL' AND asset_id IS NOT NULL AND "timestamp" IS NOT NULL
), nearest AS (
    SELECT asset_id, "timestamp", min({'apart': abs(epoch_us(raised_at) - epoch_us("timestamp")), 'raised_at': raised_at}) AS alert
    FROM (SELECT DISTINCT asset_id, "timestamp" FROM critical) JOIN alert_history USING (asset_id)
    WHERE raised_at IS NOT NULL
    GROUP BY asset_id, "timestamp"
)
SELECT critical.*, alert.raised_at AS nearest_alert_at
FROM critical LEFT JOIN nearest USING (asset_id, "timestamp")
WHERE alert IS NULL OR alert.apart > 900e6
