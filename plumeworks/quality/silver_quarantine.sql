SELECT * EXCLUDE (raw, bad_methane, bad_pressure, bad_status),
       concat_ws(',', if(bad_methane, 'valid_methane_level', NULL), if(bad_pressure, 'valid_pressure', NULL),
                 if(bad_status, 'valid_alert_status', NULL)) AS failed_rules,
       (bad_methane AND raw.methane_level IS NULL OR bad_pressure AND raw.pressure IS NULL) IS TRUE AS from_fill
FROM (
    SELECT *, methane_level NOT BETWEEN 0 AND 100 AS bad_methane, pressure NOT BETWEEN 0 AND 1000 AS bad_pressure,
           alert_status NOT IN ('NORMAL', 'WARNING', 'CRITICAL', 'UNKNOWN') AS bad_status
    FROM {{filled_readings}})
WHERE bad_methane OR bad_pressure OR bad_status
