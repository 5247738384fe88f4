WITH rising AS (
    SELECT DISTINCT asset_id, timestamp_day::DATE AS day, daily_methane_level AS level
    FROM {{gold_asset_emissions_trends}}
    WHERE weekly_methane_trend = 'INCREASING'
)
SELECT asset_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       arg_min(level, day) AS first_level, arg_max(level, day) AS last_level, max(level) AS peak_level
FROM (SELECT *, day - (row_number() OVER (PARTITION BY asset_id ORDER BY day))::INTEGER AS streak FROM rising)
GROUP BY asset_id, streak
HAVING count(*) >= 3
