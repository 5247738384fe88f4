WITH snapshots AS (
    SELECT version, asset_id, operational_status, methane_limit
    FROM {{ordered_config_changes}}
    JOIN (VALUES (1, TIMESTAMPTZ '2024-02-15'), (2, TIMESTAMPTZ '2024-03-01'), (3, TIMESTAMPTZ 'infinity')) runs(version, deadline)
        ON received_at < deadline
    QUALIFY step = max(step) OVER (PARTITION BY version, asset_id) AND NOT deletes
), earlier AS (
    SELECT * REPLACE (version + 1 AS version) FROM snapshots WHERE version < 3
)
SELECT version AS commit_version, asset_id,
       if((version, asset_id) IN (SELECT (version, asset_id) FROM earlier), 'update_postimage', 'insert') AS change_type,
       operational_status, methane_limit
FROM (FROM snapshots EXCEPT FROM earlier)
UNION ALL
SELECT version, asset_id,
       if((version, asset_id) IN (SELECT (version, asset_id) FROM snapshots), 'update_preimage', 'delete'),
       operational_status, methane_limit
FROM (FROM earlier EXCEPT FROM snapshots)
