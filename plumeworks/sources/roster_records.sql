-- Typed shift records, and whether each has both of its id fields.
SELECT max(whole) FILTER (name = 'shift_id') AS shift_id,
       max(whole) FILTER (name = 'site_id') AS site_id,
       max(text) FILTER (name = 'shift_name') AS shift_name,
       max(instant) FILTER (name = 'starts_at') AS starts_at,
       max(instant) FILTER (name = 'ends_at') AS ends_at,
       max(text) FILTER (name = 'crew') AS crew,
       try_cast(max(whole) FILTER (name = 'headcount') AS INTEGER) AS headcount,
       file_path,
       count(text) FILTER (name IN ('shift_id', 'site_id')) = 2 AS has_ids
FROM {{landed_cells}}
WHERE feed = 'shift_schedule'
GROUP BY file_path, record_number
