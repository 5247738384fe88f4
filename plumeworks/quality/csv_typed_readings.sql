SELECT file_path, record_number::INTEGER AS record_number,
       max(whole) FILTER (name = 'emission_id') AS emission_id,
       max(whole) FILTER (name = 'asset_id') AS asset_id,
       max(whole) FILTER (name = 'site_id') AS site_id,
       max(instant) FILTER (name = 'timestamp') AS "timestamp",
       max(number) FILTER (name = 'methane_level') AS methane_level,
       max(number) FILTER (name = 'co2_level') AS co2_level,
       max(number) FILTER (name = 'nox_level') AS nox_level,
       max(number) FILTER (name = 'temperature') AS temperature,
       max(number) FILTER (name = 'pressure') AS pressure,
       max(number) FILTER (name = 'flow_rate') AS flow_rate,
       max(text) FILTER (name = 'alert_status') AS alert_status,
       count(text) FILTER (
           (name IN ('emission_id', 'asset_id', 'site_id') AND whole IS NULL)
           OR (name = 'timestamp' AND instant IS NULL)
           OR (name IN ('methane_level', 'co2_level', 'nox_level', 'temperature', 'pressure', 'flow_rate') AND number IS NULL)
       )::INTEGER AS n_malformed
FROM {{landed_cells}}
WHERE feed = 'field_readings'
GROUP BY 1, 2
