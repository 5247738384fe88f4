WITH jobs AS (
    SELECT DISTINCT asset_id, started_at::DATE AS day, maintenance_type
    FROM maintenance_record WHERE asset_id IS NOT NULL AND started_at IS NOT NULL
), repairs AS (
    SELECT * FROM jobs WHERE maintenance_type = 'CORRECTIVE'
), followed AS (
    SELECT day, (SELECT min(asset_type) FROM asset a WHERE a.asset_id = r.asset_id) AS asset_type,
           (SELECT min(day) FROM repairs n WHERE n.asset_id = r.asset_id AND n.day > r.day) AS next_day
    FROM repairs r
), spells AS (
    SELECT *, (coalesce(next_day, (SELECT max(day) FROM jobs)) - day)::INTEGER AS days FROM followed
), endings AS (
    SELECT asset_type, days, count(next_day) AS n_failed, count(*) FILTER (next_day IS NULL) AS n_still_running
    FROM spells GROUP BY ALL
), watched AS (
    SELECT *, (SELECT count(*) FROM spells s WHERE s.asset_type IS NOT DISTINCT FROM e.asset_type AND s.days >= e.days) AS n_at_risk
    FROM endings e
)
SELECT *, product(1 - n_failed / n_at_risk) OVER (PARTITION BY asset_type ORDER BY days) AS survival FROM watched
