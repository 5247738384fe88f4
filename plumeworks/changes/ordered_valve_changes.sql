-- Usable valve changes, numbered per valve in the order in which they take effect.
SELECT *, operation IS NOT DISTINCT FROM 'DELETE' AS deletes,
       row_number() OVER (
           PARTITION BY valve_id
           ORDER BY changed_at, change_seq NULLS FIRST, asset_id NULLS FIRST, operation NULLS FIRST,
                    compliance_status NULLS FIRST, leak_rate NULLS FIRST, received_at) AS step
FROM valve_compliance_changes
WHERE valve_id IS NOT NULL AND changed_at IS NOT NULL
