WITH RECURSIVE alerts AS (
    SELECT DISTINCT alert_id, asset_id, raised_at FROM alert_history
    WHERE alert_id IS NOT NULL AND asset_id IS NOT NULL AND raised_at IS NOT NULL
), related(one, other) AS (
    SELECT asset_id, asset_id FROM alerts
    UNION ALL SELECT asset_id, parent_asset_id FROM asset
    UNION ALL SELECT parent_asset_id, asset_id FROM asset
), links AS (
    SELECT DISTINCT a.alert_id, b.alert_id AS linked_id
    FROM alerts a JOIN (SELECT DISTINCT * FROM related) ON one = a.asset_id JOIN alerts b ON other = b.asset_id
    WHERE abs(epoch_us(a.raised_at) - epoch_us(b.raised_at)) <= 900e6
), reached(origin, alert_id) AS (
    SELECT alert_id, alert_id FROM links GROUP BY alert_id HAVING min(linked_id) = alert_id
    UNION
    SELECT origin, linked_id FROM reached JOIN links USING (alert_id)
), labelled AS (SELECT alert_id, min(origin) AS incident_id FROM reached GROUP BY alert_id),
incidents AS (
    SELECT incident_id, count(DISTINCT alert_id) AS n_alerts, count(DISTINCT asset_id) AS n_assets, min(raised_at) AS started_at
    FROM alerts JOIN labelled USING (alert_id)
    GROUP BY incident_id
)
SELECT alert_id, incidents.* FROM labelled JOIN incidents USING (incident_id)
