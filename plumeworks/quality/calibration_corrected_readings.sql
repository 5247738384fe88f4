SELECT r.emission_id, r.asset_id, r."timestamp", r.methane_level, c.calibration_id,
       CASE WHEN c.asset_id IS NULL THEN 'NONE' WHEN r."timestamp" > c.valid_until THEN 'EXPIRED' ELSE 'VALID' END AS calibration_state,
       r.methane_level * c.reference_value / c.measured_value AS corrected_methane_level
FROM sensor_emissions r
LEFT JOIN {{calibration_periods}} c ON c.asset_id = r.asset_id AND c.calibrated_at <= r."timestamp" AND r."timestamp" < c.replaced_at
