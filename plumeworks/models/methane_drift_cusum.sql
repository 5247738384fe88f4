WITH RECURSIVE hours AS MATERIALIZED (
    SELECT *, median(hourly_methane_level) OVER (PARTITION BY asset_id) AS baseline,
           row_number() OVER (PARTITION BY asset_id ORDER BY timestamp_hour) AS step
    FROM {{hourly_methane}}
    QUALIFY baseline > 0
), walk(asset_id, step, timestamp_hour, baseline, excess_sum) AS (
    SELECT asset_id, step, timestamp_hour, baseline, greatest(hourly_methane_level - 1.5 * baseline, 0) FROM hours WHERE step = 1
    UNION ALL
    SELECT h.asset_id, h.step, h.timestamp_hour, h.baseline,
           greatest(if(w.excess_sum - 5 * h.baseline > 1e-9, 0, w.excess_sum) + h.hourly_methane_level - 1.5 * h.baseline, 0)
    FROM walk w JOIN hours h ON h.asset_id = w.asset_id AND h.step = w.step + 1
)
SELECT asset_id, timestamp_hour, (row_number() OVER (PARTITION BY asset_id ORDER BY step))::INTEGER AS alarm_number,
       baseline, excess_sum
FROM walk
WHERE excess_sum - 5 * baseline > 1e-9
