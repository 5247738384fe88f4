WITH holds AS (
    SELECT *, least(measured_at + INTERVAL 1 HOUR, lead(measured_at) OVER (PARTITION BY asset_id ORDER BY measured_at)) AS held_until
    FROM {{methane_points}}
), shares AS (
    SELECT *, (epoch_us(least(held_until, (day + 1)::TIMESTAMPTZ)) - epoch_us(greatest(measured_at, day::TIMESTAMPTZ))) / 1e6 AS held
    FROM (SELECT *, unnest([measured_at::DATE, measured_at::DATE + 1]) AS day FROM holds)
)
SELECT asset_id, day, sum(held) AS covered_seconds, sum(level * held) / sum(held) AS weighted_methane_level,
       sum(if(level > 100, held, 0)) AS seconds_above_limit
FROM shares
WHERE held > 0
GROUP BY asset_id, day
