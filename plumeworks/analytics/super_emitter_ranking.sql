WITH loads AS (
    SELECT asset_id, avg(methane_level * flow_rate) AS methane_load
    FROM {{silver_sensor_emissions}}
    WHERE asset_id IS NOT NULL AND methane_level >= 0 AND flow_rate >= 0
    GROUP BY asset_id
    HAVING methane_load > 0
)
SELECT asset_id, row_number() OVER w AS "position", methane_load, methane_load / sum(methane_load) OVER () AS share,
       sum(methane_load) OVER w / sum(methane_load) OVER () AS cumulative_share,
       round(cumulative_share - share, 12) < 0.5 AS is_super_emitter
FROM loads
WINDOW w AS (ORDER BY round(methane_load, 4) DESC, asset_id)
