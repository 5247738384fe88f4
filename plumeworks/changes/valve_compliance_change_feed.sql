WITH changes AS {{ordered_valve_changes}},
days AS (SELECT DISTINCT valve_id, received_at::DATE AS commit_date FROM changes),
states AS (
    SELECT closing, commit_date, valve_id, asset_id, compliance_status, leak_rate
    FROM (SELECT *, unnest([false, true]) AS closing FROM days) JOIN changes USING (valve_id)
    WHERE received_at::DATE < commit_date + closing::INTEGER
    QUALIFY step = max(step) OVER (PARTITION BY closing, commit_date, valve_id) AND NOT deletes
)
SELECT commit_date, valve_id,
       CASE WHEN count(*) OVER (PARTITION BY commit_date, valve_id) = 1 THEN if(closing, 'insert', 'delete')
            ELSE if(closing, 'update_postimage', 'update_preimage') END AS change_type,
       asset_id, compliance_status, leak_rate
FROM states
QUALIFY count(*) OVER (PARTITION BY commit_date, valve_id, asset_id, compliance_status, leak_rate) = 1
