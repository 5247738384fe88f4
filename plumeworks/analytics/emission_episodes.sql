WITH marked AS (
    SELECT *, (lag(level) OVER w > 100 AND measured_at <= lag(measured_at) OVER w + INTERVAL 2 HOURS) IS NOT TRUE AS opens
    FROM {{methane_points}}
    WINDOW w AS (PARTITION BY asset_id ORDER BY measured_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY asset_id ORDER BY measured_at) AS episode FROM marked WHERE level > 100
)
SELECT asset_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS n_points,
       max(level) AS peak_level, avg(level) AS mean_level
FROM numbered
GROUP BY asset_id, episode
