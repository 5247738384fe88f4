WITH counts AS (
    SELECT date_trunc('month', "timestamp") AS month, 1 AS received FROM sensor_emissions
    UNION ALL BY NAME
    SELECT date_trunc('month', "timestamp") AS month, 1 AS enriched FROM {{enriched_sensor_emissions}}
    UNION ALL BY NAME
    SELECT date_trunc('month', date) AS month, measurement_count AS daily FROM {{gold_daily_asset_emissions}}
    UNION ALL BY NAME
    SELECT month, total_measurements AS monthly FROM {{gold_monthly_site_emissions}}
)
SELECT month, count(received) AS n_received, count(enriched) - count(received) AS n_added_by_registers,
       sum(daily)::BIGINT AS n_in_daily, sum(monthly)::BIGINT AS n_in_monthly,
       n_in_daily = count(enriched) AND n_in_monthly = count(enriched) AS reconciles
FROM counts
GROUP BY month
