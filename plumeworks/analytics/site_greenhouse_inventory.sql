WITH hours AS (
    SELECT site_id, asset_id, date_trunc('hour', "timestamp") AS hour, count(*) AS n,
           avg(methane_level * flow) FILTER (flow >= 0 AND methane_level >= 0 AND methane_level != 999.9) AS methane,
           avg(co2_level * flow) FILTER (flow >= 0 AND co2_level >= 0) AS co2,
           avg(nox_level * flow) FILTER (flow >= 0 AND nox_level >= 0) AS nox
    FROM {{typed_readings}}
    WHERE site_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
), completed AS (
    SELECT site_id, date_trunc('month', hour) AS month, methane IS NOT NULL AS is_measured, asset_id IS NOT NULL AS known,
           if(asset_id IS NULL, 1, n / sum(n) OVER (PARTITION BY asset_id, hour)) AS part,
           coalesce(methane, avg(methane) OVER w) / 1e6 * 16.043 / 23.645 AS methane_rate,
           coalesce(co2, avg(co2) OVER w) / 1e6 * 44.009 / 23.645 AS co2_rate,
           coalesce(nox, avg(nox) OVER w) / 1e6 * 46.006 / 23.645 AS nox_rate
    FROM hours
    WINDOW w AS (PARTITION BY site_id, asset_id, date_trunc('month', hour))
)
SELECT month, site_id, sum(if(known, part, 0)) AS asset_hours,
       sum(part * is_measured::INTEGER) FILTER (known) / sum(part) FILTER (known) AS methane_measured_share,
       sum(part * methane_rate) FILTER (known) AS methane_kg, sum(part * co2_rate) FILTER (known) AS co2_kg,
       sum(part * nox_rate) FILTER (known) AS nox_kg, list_sum([co2_kg, 29.8 * methane_kg]) AS co2e_kg,
       sum(if(known, 0, part)) AS unattributed_hours,
       sum(part * list_sum([co2_rate, 29.8 * methane_rate])) FILTER (NOT known) AS unattributed_co2e_kg
FROM completed
GROUP BY month, site_id
