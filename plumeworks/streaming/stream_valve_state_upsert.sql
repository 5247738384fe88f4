SELECT valve_id, change_seq, asset_id, changed_at, compliance_status, leak_rate
FROM {{ordered_valve_changes}}
QUALIFY step = max(step) OVER (PARTITION BY valve_id) AND NOT deletes
