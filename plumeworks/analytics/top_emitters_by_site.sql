WITH means AS (
    SELECT date_trunc('month', "timestamp") AS month, site_id, asset_id, avg(methane_level) AS avg_methane_level,
           count(*) AS n_readings
    FROM {{silver_sensor_emissions}}
    WHERE site_id IS NOT NULL AND asset_id IS NOT NULL AND "timestamp" IS NOT NULL AND methane_level IS NOT NULL
    GROUP BY ALL
)
SELECT month, site_id,
       (row_number() OVER (PARTITION BY month, site_id ORDER BY round(avg_methane_level, 6) DESC, asset_id))::INTEGER AS "position",
       asset_id, avg_methane_level, n_readings
FROM means
QUALIFY "position" <= 3
