WITH all_readings AS (SELECT * FROM sensor_emissions)
(WITH sensor_emissions AS (SELECT * FROM all_readings WHERE received_at < '2024-02-15')
 SELECT 1 AS run_number, * FROM {{gold_daily_asset_emissions}})
UNION ALL
(WITH sensor_emissions AS (SELECT * FROM all_readings WHERE received_at < '2024-03-01')
 SELECT 2, * FROM {{gold_daily_asset_emissions}})
UNION ALL
SELECT 3, * FROM {{gold_daily_asset_emissions}}
