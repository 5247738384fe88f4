WITH times AS (
    SELECT DISTINCT asset_id, "timestamp" AS last_seen_at FROM sensor_emissions
    WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT asset_id, last_seen_at, lead(last_seen_at) OVER (PARTITION BY asset_id ORDER BY last_seen_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(last_seen_at) OVER ())) - epoch_us(last_seen_at)) / 3600e6 AS silent_hours
FROM times
QUALIFY silent_hours > 24
