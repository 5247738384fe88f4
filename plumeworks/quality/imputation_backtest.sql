WITH trials AS (
    SELECT asset_id,
           unnest(['methane_level', 'co2_level', 'nox_level', 'temperature', 'pressure', 'flow_rate']) AS measure,
           unnest([methane_level, co2_level, nox_level, temperature, pressure, flow]) AS measured,
           unnest([methane_estimate, co2_estimate, nox_estimate, temperature_estimate, pressure_estimate, flow_estimate]) AS estimate
    FROM {{fill_estimates}}
)
SELECT asset_id, measure, count(*) FILTER (measured IS NULL) AS n_missing,
       count(estimate) FILTER (measured IS NULL) AS n_filled, count(estimate) FILTER (measured IS NOT NULL) AS n_tested,
       if(avg(abs(measured - estimate)) < 1e-9, 0, avg(abs(measured - estimate))) AS mean_abs_error
FROM trials
GROUP BY asset_id, measure
