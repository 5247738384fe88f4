-- Typed readings with each measure's mean over the asset's three preceding rows.
SELECT *,
       avg(methane_level) OVER w AS methane_estimate, avg(co2_level) OVER w AS co2_estimate,
       avg(nox_level) OVER w AS nox_estimate, avg(temperature) OVER w AS temperature_estimate,
       avg(pressure) OVER w AS pressure_estimate, avg(flow) OVER w AS flow_estimate
FROM {{typed_readings}}
WINDOW w AS (
    PARTITION BY asset_id
    ORDER BY "timestamp" NULLS FIRST, emission_id NULLS FIRST, site_id NULLS FIRST, methane_level NULLS FIRST,
             co2_level NULLS FIRST, nox_level NULLS FIRST, temperature NULLS FIRST, pressure NULLS FIRST,
             flow_rate NULLS FIRST, alert_status NULLS FIRST, received_at
    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
