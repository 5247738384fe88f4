WITH counted AS (
    FROM {{ordered_valve_changes}} QUALIFY step = max(step) OVER (PARTITION BY valve_id, changed_at)
), held AS (
    SELECT *, coalesce(lead(changed_at) OVER (PARTITION BY valve_id ORDER BY step), max(changed_at) OVER ()) AS until
    FROM counted
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)) AS month FROM counted
), parts AS (
    SELECT *, (epoch_us(least(until, month + INTERVAL 1 MONTH)) - epoch_us(greatest(changed_at, month))) / 3.6e9 AS hours,
           (SELECT min(site_id) FROM asset a WHERE a.asset_id = held.asset_id) AS site_id
    FROM held, months
)
SELECT month, site_id, count(DISTINCT valve_id) AS n_valves, sum(hours) AS valve_hours,
       coalesce(sum(hours) FILTER (leak_rate IS NULL OR leak_rate < 0), 0) AS unmeasured_hours,
       sum(leak_rate * hours) FILTER (leak_rate >= 0) / 1000 AS leaked_kg
FROM parts
WHERE hours > 0 AND NOT deletes
GROUP BY month, site_id
