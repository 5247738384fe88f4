WITH counted AS (
    SELECT * FROM {{ordered_config_changes}} QUALIFY step = max(step) OVER (PARTITION BY asset_id, changed_at)
), effective AS (
    SELECT * FROM counted
    WINDOW w AS (PARTITION BY asset_id ORDER BY step)
    QUALIFY deletes OR lag(deletes, 1, true) OVER w
         OR lag(operational_status) OVER w IS DISTINCT FROM operational_status
         OR lag(methane_limit) OVER w IS DISTINCT FROM methane_limit
), ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY asset_id ORDER BY step) AS valid_to FROM effective
)
SELECT asset_id, (row_number() OVER (PARTITION BY asset_id ORDER BY step))::INTEGER AS version, config_id,
       operational_status, methane_limit, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended
WHERE NOT deletes
