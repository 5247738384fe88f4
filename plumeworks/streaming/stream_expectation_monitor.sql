WITH verdicts AS (
    SELECT date_trunc('hour', received_at) AS received_hour,
           unnest(['valid_methane_level', 'valid_pressure', 'valid_alert_status']) AS expectation,
           unnest([methane_level BETWEEN 0 AND 100, pressure BETWEEN 0 AND 1000,
                   nullif(alert_status, '') IN ('NORMAL', 'WARNING', 'CRITICAL', 'UNKNOWN')]) AS passes
    FROM sensor_emissions
)
SELECT received_hour, expectation, count(*) AS n_rows, count(*) FILTER (passes IS NULL) AS n_missing,
       count(*) FILTER (NOT passes) AS n_fail, n_fail / n_rows AS fail_rate
FROM verdicts
GROUP BY received_hour, expectation
