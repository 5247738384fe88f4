WITH cells AS (
    SELECT asset_id, date_trunc('month', "timestamp") AS month, date_trunc('hour', "timestamp") AS hour,
           unnest(['methane_level', 'co2_level', 'nox_level', 'temperature', 'pressure', 'flow_rate']) AS measure,
           unnest([methane_level, co2_level, nox_level, temperature, pressure, flow]) AS value
    FROM {{typed_readings}}
    WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT month, asset_id, count(DISTINCT hour) AS n_hours, measure,
       count(DISTINCT hour) FILTER (value != -999 AND (measure != 'methane_level' OR value != 999.9)) AS n_covered_hours,
       n_covered_hours / n_hours AS availability, n_covered_hours * 10 >= n_hours * 9 AS meets_target
FROM cells
GROUP BY month, asset_id, measure
