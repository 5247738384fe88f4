-- The typed records of both change feeds at the time in `deadline`, and whether their feed is sound then.
WITH landing_files AS (
    FROM change_feed_files WHERE received_at < (FROM deadline)
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC, delivery_id DESC) = 1
), records AS (
    SELECT feed, count(text) FILTER (name IN ('asset_id', if(is_valve, 'valve_id', 'config_id'))) = 2 AS has_ids,
           max(whole) FILTER (name = 'config_id' AND NOT is_valve) AS config_id,
           max(whole) FILTER (name = 'valve_id' AND is_valve) AS valve_id,
           max(whole) FILTER (name = 'change_seq' AND is_valve) AS change_seq,
           max(whole) FILTER (name = 'asset_id') AS asset_id,
           max(instant) FILTER (name = 'changed_at') AS changed_at,
           max(text) FILTER (name = 'operation') AS operation,
           max(text) FILTER (name = 'operational_status' AND NOT is_valve) AS operational_status,
           max(number) FILTER (name = 'methane_limit' AND NOT is_valve) AS methane_limit,
           max(text) FILTER (name = 'compliance_status' AND is_valve) AS compliance_status,
           max(number) FILTER (name = 'leak_rate' AND is_valve) AS leak_rate
    FROM (SELECT *, feed = 'valve_compliance_changes' AS is_valve FROM {{landed_cells}})
    WHERE feed IN ('asset_config_changes', 'valve_compliance_changes')
    GROUP BY feed, file_path, record_number
)
SELECT 'bronze_' || feed AS dataset, bool_and(has_ids) OVER (PARTITION BY feed) AS is_sound, * EXCLUDE (feed, has_ids)
FROM records
