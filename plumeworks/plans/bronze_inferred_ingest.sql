SELECT c.feed, file_path, record_number::INTEGER AS record_number, column_name, inferred_type AS stored_type,
       CASE WHEN inferred_type IN ('int', 'bigint') THEN whole END AS whole_value,
       CASE WHEN inferred_type = 'double' THEN number END AS double_value,
       CASE WHEN inferred_type IN ('date', 'timestamp') THEN coalesce(instant, day::TIMESTAMP AT TIME ZONE 'UTC') END AS time_value,
       CASE WHEN inferred_type = 'string' THEN text END AS text_value
FROM {{landed_cells}} c JOIN {{csv_schema_inference}} t ON t.feed = c.feed AND t.column_name = c.name
WHERE text IS NOT NULL
