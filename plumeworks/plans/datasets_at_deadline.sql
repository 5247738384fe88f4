-- All nineteen datasets after the run whose time is in `deadline`.
WITH sensor_emissions AS (FROM main.sensor_emissions WHERE received_at < (FROM deadline)),
guarded AS (
    (WITH cutoff AS (SELECT TIMESTAMPTZ '2024-02-15 00:00:00+00') SELECT 1 AS run, * FROM {{guarded_before_cutoff}})
    UNION ALL
    (WITH cutoff AS (SELECT least(TIMESTAMPTZ '2024-03-01 00:00:00+00', (FROM deadline))) SELECT 2, * FROM {{guarded_before_cutoff}})
    UNION ALL
    (WITH cutoff AS (FROM deadline) SELECT 3, * FROM {{guarded_before_cutoff}})
), datasets AS (
    -- Feeds only grow, so the last load that was published is the largest.
    SELECT dataset, arg_max(status, run) AS status, max(n_rows) FILTER (status = 'PUBLISHED') AS n_rows,
           NULL::DOUBLE AS methane_total, max(n_violations) AS n_violations
    FROM guarded GROUP BY dataset
    UNION ALL SELECT dataset, 'PUBLISHED', n_rows, methane_total, NULL FROM {{medallion_restart_after_stop}}
    UNION ALL SELECT 'enriched_sensor_emissions', 'PUBLISHED', count(*), NULL, NULL FROM {{enriched_sensor_emissions}}
), rules AS (
    SELECT dataset, max(n_fail) FILTER (expectation = 'valid_methane_level') AS n_bad_methane,
           max(n_fail) FILTER (expectation = 'valid_pressure') AS n_bad_pressure,
           max(n_fail) FILTER (expectation = 'valid_alert_status') AS n_bad_status
    FROM {{silver_expectation_report}} GROUP BY dataset
)
FROM datasets LEFT JOIN rules USING (dataset)
