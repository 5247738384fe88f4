WITH levels AS (
    SELECT asset_id, "timestamp" AS measured_at, methane_level
    FROM sensor_emissions
    WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL AND methane_level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY "timestamp" DESC, received_at DESC, methane_level DESC) = 1
), valves AS (
    SELECT asset_id, count(*) AS n, count(*) FILTER (compliance_status = 'NON_COMPLIANT') AS n_failing
    FROM {{stream_valve_state_upsert}} WHERE asset_id IS NOT NULL GROUP BY asset_id
)
SELECT asset_id, measured_at, methane_level, operational_status, methane_limit, methane_level > methane_limit AS over_limit,
       coalesce(n, 0) AS n_valves, coalesce(n_failing, 0) AS n_failing_valves
FROM levels FULL JOIN {{asset_config_upsert}} USING (asset_id) FULL JOIN valves USING (asset_id)
