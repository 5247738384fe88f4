SELECT *, count(*) OVER (PARTITION BY emission_id) AS n_deliveries
FROM sensor_emissions
WHERE emission_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY emission_id
    ORDER BY received_at DESC, asset_id DESC NULLS LAST, site_id DESC NULLS LAST, "timestamp" DESC NULLS LAST,
             methane_level DESC NULLS LAST, co2_level DESC NULLS LAST, nox_level DESC NULLS LAST,
             temperature DESC NULLS LAST, pressure DESC NULLS LAST, flow_rate DESC NULLS LAST,
             alert_status DESC NULLS LAST) = 1
