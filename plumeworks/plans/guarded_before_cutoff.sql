-- The guarded feeds as far as they had been received at the time in `cutoff`.
WITH landing_files AS (FROM main.landing_files WHERE received_at < (FROM cutoff)),
asset_config_changes AS (FROM main.asset_config_changes WHERE received_at < (FROM cutoff)),
valve_compliance_changes AS (FROM main.valve_compliance_changes WHERE received_at < (FROM cutoff))
FROM {{bronze_guarded_ingest}}
