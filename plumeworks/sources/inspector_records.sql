-- Typed inspector records, and whether each has its id field.
SELECT max(whole) FILTER (name = 'inspector_id') AS inspector_id,
       max(day) FILTER (name = 'certified_until') AS certified_until,
       count(text) FILTER (name = 'inspector_id') = 1 AS has_ids
FROM {{landed_cells}}
WHERE feed = 'inspectors'
GROUP BY file_path, record_number
