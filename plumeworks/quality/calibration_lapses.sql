SELECT c.asset_id, c.calibration_id, c.valid_until AS lapsed_at, nullif(c.replaced_at, 'infinity') AS recalibrated_at,
       count(*) AS n_readings, max(r."timestamp") AS last_reading_at, max(r.methane_level) AS peak_methane_level
FROM {{calibration_periods}} c
JOIN sensor_emissions r ON c.asset_id = r.asset_id AND c.calibrated_at <= r."timestamp" AND r."timestamp" < c.replaced_at
WHERE r."timestamp" > c.valid_until AND r.methane_level IS NOT NULL
GROUP BY c.asset_id, c.calibration_id, c.valid_until, c.replaced_at
