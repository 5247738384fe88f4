-- The readings that have an asset, a time and a methane level.
SELECT asset_id, "timestamp" AS measured_at, methane_level
FROM sensor_emissions
WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL AND methane_level IS NOT NULL
