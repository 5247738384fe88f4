WITH periods AS (
    SELECT *, (SELECT min(site_id) FROM asset a WHERE a.asset_id = p.asset_id) AS site_id,
           epoch_us(coalesce(ended_at, (SELECT max(changed_at) FROM valve_compliance_changes WHERE valve_id IS NOT NULL)))
               - epoch_us(started_at) AS micros
    FROM {{valve_noncompliance_periods}} p
), leaks AS (
    SELECT *, micros > 15 * 86400e6 AS is_past_due FROM periods
)
SELECT date_trunc('month', started_at) AS month, site_id, count(*) AS n_leaks,
       count(*) FILTER (outcome != 'OPEN' AND NOT is_past_due) AS n_ended_in_time,
       count(*) FILTER (outcome != 'OPEN' AND is_past_due) AS n_ended_late,
       count(*) FILTER (outcome = 'OPEN' AND is_past_due) AS n_overdue,
       coalesce(sum(max_leak_rate * micros / 3.6e9 / 1000) FILTER (max_leak_rate > 0), 0) AS max_leaked_kg
FROM leaks
GROUP BY ALL
