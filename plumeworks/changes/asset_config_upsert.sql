SELECT asset_id, config_id, changed_at, operational_status, methane_limit
FROM {{ordered_config_changes}}
QUALIFY step = max(step) OVER (PARTITION BY asset_id) AND NOT deletes
