WITH jobs AS (
    SELECT DISTINCT maintenance_id, asset_id, maintenance_type, started_at, ended_at FROM maintenance_record
    WHERE asset_id IS NOT NULL AND started_at <= ended_at
), compared AS (
    SELECT j.*, count(*) FILTER (measured_at < started_at) AS n_before, count(*) FILTER (measured_at > ended_at) AS n_after,
           avg(methane_level) FILTER (measured_at < started_at) AS methane_before,
           avg(methane_level) FILTER (measured_at > ended_at) AS methane_after
    FROM jobs j
    LEFT JOIN {{measured_methane}} r
        ON r.asset_id = j.asset_id AND measured_at BETWEEN started_at - INTERVAL 168 HOURS AND ended_at + INTERVAL 168 HOURS
    GROUP BY ALL
)
SELECT *, methane_after / nullif(methane_before, 0) AS methane_ratio FROM compared
