WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT asset_id, received_at AS notified_at, emission_id, "timestamp", methane_level
    FROM sensor_emissions
    WHERE asset_id IS NOT NULL AND alert_status = 'CRITICAL'
    QUALIFY row_number() OVER (PARTITION BY asset_id, received_at
                               ORDER BY "timestamp" NULLS FIRST, emission_id NULLS FIRST, methane_level NULLS FIRST) = 1
), sent(asset_id, notified_at) AS (
    SELECT asset_id, min(notified_at) FROM candidates GROUP BY asset_id
    UNION ALL
    SELECT c.asset_id, min(c.notified_at)
    FROM sent s JOIN candidates c ON c.asset_id = s.asset_id AND c.notified_at >= s.notified_at + INTERVAL 1 HOUR
    GROUP BY c.asset_id
)
SELECT c.*, (SELECT min(asset_name) FROM asset a WHERE a.asset_id = c.asset_id) AS asset_name
FROM candidates c JOIN sent USING (asset_id, notified_at)
