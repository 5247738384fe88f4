(WITH deadline AS (SELECT TIMESTAMPTZ '2024-02-15 00:00:00+00') SELECT 1 AS run_number, * FROM {{gold_under_restated_registers}})
UNION ALL
(WITH deadline AS (SELECT TIMESTAMPTZ '2024-03-01 00:00:00+00') SELECT 2, * FROM {{gold_under_restated_registers}})
UNION ALL
(WITH deadline AS (SELECT TIMESTAMPTZ 'infinity') SELECT 3, * FROM {{gold_under_restated_registers}})
