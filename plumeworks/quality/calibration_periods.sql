-- The usable calibration of each asset and time, and when the next one replaced it.
WITH tests AS (
    SELECT * FROM calibration_records
    WHERE asset_id IS NOT NULL AND calibrated_at IS NOT NULL AND reference_value > 0 AND measured_value > 0
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, calibrated_at
        ORDER BY calibration_id DESC NULLS LAST, valid_until DESC NULLS LAST, reference_value DESC, measured_value DESC) = 1
)
SELECT *, lead(calibrated_at, 1, 'infinity') OVER (PARTITION BY asset_id ORDER BY calibrated_at) AS replaced_at FROM tests
