WITH RECURSIVE listed AS (SELECT DISTINCT asset_id FROM asset WHERE asset_id IS NOT NULL),
links AS (SELECT DISTINCT asset_id, parent_asset_id FROM asset WHERE parent_asset_id IN (FROM listed)),
walks(member, asset_id, visited) AS (
    SELECT asset_id, asset_id, [asset_id] FROM listed
    UNION ALL
    SELECT member, parent_asset_id, list_append(visited, parent_asset_id)
    FROM walks JOIN links USING (asset_id)
    WHERE NOT list_contains(visited, parent_asset_id)
), members AS (SELECT asset_id, member, min(len(visited)) - 1 AS hops FROM walks GROUP BY asset_id, member)
SELECT m.asset_id, count(DISTINCT member) AS n_assets, max(hops)::INTEGER AS depth, count(r.asset_id) AS n_readings,
       count(*) FILTER (alert_status = 'CRITICAL') AS n_critical, avg(methane_level) AS avg_methane_level
FROM members m LEFT JOIN sensor_emissions r ON r.asset_id = m.member
GROUP BY m.asset_id
