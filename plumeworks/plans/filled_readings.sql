-- Cleaned readings, each with the part of its raw row that other statements need.
SELECT emission_id, asset_id, site_id, "timestamp",
       coalesce(methane_level, methane_estimate) AS methane_level,
       coalesce(co2_level, co2_estimate) AS co2_level,
       coalesce(nox_level, nox_estimate) AS nox_level,
       coalesce(temperature, temperature_estimate) AS temperature,
       coalesce(pressure, pressure_estimate) AS pressure,
       coalesce(flow, flow_estimate) AS flow_rate,
       status AS alert_status, score AS data_quality_score,
       {'methane_level': methane_level, 'pressure': pressure, 'received_at': received_at} AS raw
FROM {{fill_estimates}}
