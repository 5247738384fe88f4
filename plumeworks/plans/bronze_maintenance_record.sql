SELECT * REPLACE (nullif(maintenance_type, '') AS maintenance_type, nullif(notes, '') AS notes)
FROM maintenance_record
WHERE NOT EXISTS (SELECT 1 FROM maintenance_record WHERE maintenance_id IS NULL OR asset_id IS NULL)
