SELECT file_path, count(*) AS n_records, count(*) FILTER (n_malformed > 0) AS n_malformed_records,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp, max(methane_level) AS max_methane_level
FROM {{csv_typed_readings}}
GROUP BY file_path
