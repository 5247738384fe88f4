SELECT emission_id, asset_id, site_id, "timestamp",
       coalesce(methane_level, avg(methane_level) OVER w) AS methane_level,
       coalesce(co2_level, avg(co2_level) OVER w) AS co2_level,
       coalesce(nox_level, avg(nox_level) OVER w) AS nox_level,
       coalesce(temperature, avg(temperature) OVER w) AS temperature,
       coalesce(pressure, avg(pressure) OVER w) AS pressure,
       coalesce(flow, avg(flow) OVER w) AS flow_rate,
       status AS alert_status, score AS data_quality_score, received_at
FROM {{typed_readings}} r
WINDOW w AS (
    PARTITION BY asset_id
    ORDER BY received_at, "timestamp" NULLS FIRST, emission_id NULLS FIRST, site_id NULLS FIRST,
             r.methane_level NULLS FIRST, r.co2_level NULLS FIRST, r.nox_level NULLS FIRST, r.temperature NULLS FIRST,
             r.pressure NULLS FIRST, r.flow_rate NULLS FIRST, r.alert_status NULLS FIRST
    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
