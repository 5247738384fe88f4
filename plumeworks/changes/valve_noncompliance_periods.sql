WITH counted AS (
    SELECT *, compliance_status IS NOT DISTINCT FROM 'NON_COMPLIANT' AND NOT deletes AS failing
    FROM {{ordered_valve_changes}}
    QUALIFY step = max(step) OVER (PARTITION BY valve_id, changed_at)
), marked AS (
    SELECT *, count(*) FILTER (NOT failing) OVER w AS period,
           lead(changed_at) OVER w AS next_at, lead(deletes) OVER w AS next_deletes
    FROM counted
    WINDOW w AS (PARTITION BY valve_id ORDER BY step)
)
SELECT valve_id, min(changed_at) AS started_at, first(asset_id ORDER BY step) AS asset_id,
       last(next_at ORDER BY step) AS ended_at,
       CASE last(next_deletes ORDER BY step) WHEN true THEN 'REMOVED' WHEN false THEN 'CLEARED' ELSE 'OPEN' END AS outcome,
       count(*) AS n_findings, max(leak_rate) AS max_leak_rate
FROM marked
WHERE failing
GROUP BY valve_id, period
