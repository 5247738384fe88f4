-- The three gold tables side by side, with the statements received before the time in `deadline`.
WITH on_assets AS (
    FROM asset_restatements WHERE received_at < (FROM deadline) QUALIFY received_at = max(received_at) OVER (PARTITION BY asset_id)
), on_sites AS (
    FROM site_restatements WHERE received_at < (FROM deadline) QUALIFY received_at = max(received_at) OVER (PARTITION BY site_id)
), asset AS (
    FROM main.asset ANTI JOIN on_assets USING (asset_id)
    UNION ALL SELECT * EXCLUDE (operation, received_at) FROM on_assets WHERE operation IS DISTINCT FROM 'DELETE'
), site_info AS (
    FROM main.site_info ANTI JOIN on_sites USING (site_id)
    UNION ALL SELECT * EXCLUDE (operation, received_at) FROM on_sites WHERE operation IS DISTINCT FROM 'DELETE'
)
SELECT 'gold_daily_asset_emissions' AS dataset, date AS period, asset_id AS entity_id, asset_name AS entity_name,
       asset_type AS entity_type, operational_status AS detail, measurement_count AS n_rows,
       avg_methane_level AS methane_level, NULL AS weekly_avg_methane
FROM {{gold_daily_asset_emissions}}
UNION ALL
SELECT 'gold_monthly_site_emissions', month, site_id, site_name, site_type, location, total_measurements, avg_methane_level, NULL
FROM {{gold_monthly_site_emissions}}
UNION ALL
SELECT 'gold_asset_emissions_trends', timestamp_hour, asset_id, asset_name, asset_type, NULL, NULL, hourly_methane_level, weekly_avg_methane
FROM {{gold_asset_emissions_trends}}
