-- Usable configuration changes, numbered per asset in the order in which they take effect.
SELECT *, operation IS NOT DISTINCT FROM 'DELETE' AS deletes,
       row_number() OVER (
           PARTITION BY asset_id
           ORDER BY changed_at, config_id NULLS FIRST, operation NULLS FIRST, operational_status NULLS FIRST,
                    methane_limit NULLS FIRST, received_at) AS step
FROM asset_config_changes
WHERE asset_id IS NOT NULL AND changed_at IS NOT NULL
