SELECT 'bronze_sensor_emissions' AS dataset, 1 AS built_in_attempt, count(*) AS n_rows, sum(methane_level) AS methane_total
FROM sensor_emissions
UNION ALL SELECT 'bronze_asset_info', 1, count(*), NULL FROM asset
UNION ALL SELECT 'bronze_site_info', 1, count(*), NULL FROM site_info
UNION ALL SELECT 'silver_sensor_emissions', 1, count(*), sum(methane_level) FROM {{silver_sensor_emissions}}
UNION ALL SELECT 'gold_daily_asset_emissions', 2, count(*), sum(avg_methane_level) FROM {{gold_daily_asset_emissions}}
UNION ALL SELECT 'gold_monthly_site_emissions', 2, count(*), sum(avg_methane_level) FROM {{gold_monthly_site_emissions}}
UNION ALL SELECT 'gold_asset_emissions_trends', 2, count(*), sum(hourly_methane_level) FROM {{gold_asset_emissions_trends}}
