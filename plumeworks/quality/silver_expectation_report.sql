WITH verdicts AS (
    SELECT unnest(['valid_methane_level', 'valid_pressure', 'valid_alert_status']) AS expectation, 1 AS counted,
           unnest([methane_level BETWEEN 0 AND 100, pressure BETWEEN 0 AND 1000,
                   alert_status IN ('NORMAL', 'WARNING', 'CRITICAL', 'UNKNOWN')]) AS passes
    FROM {{silver_sensor_emissions}}
)
SELECT 'silver_sensor_emissions' AS dataset, expectation, 'warn' AS action, count(counted) AS n_rows,
       count(counted) FILTER (passes) AS n_pass, count(counted) FILTER (NOT passes) AS n_fail,
       count(counted) FILTER (passes IS NULL) AS n_null
FROM (VALUES ('valid_methane_level'), ('valid_pressure'), ('valid_alert_status')) rules(expectation)
LEFT JOIN verdicts USING (expectation)
GROUP BY expectation
