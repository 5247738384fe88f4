SELECT asset_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS n_points, level AS methane_level
FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY measured_at)
              - row_number() OVER (PARTITION BY asset_id, level ORDER BY measured_at) AS run
    FROM {{methane_points}})
WHERE level <> 0
GROUP BY asset_id, level, run
HAVING count(*) >= 4
