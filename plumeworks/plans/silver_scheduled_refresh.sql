SELECT * EXCLUDE (raw),
       CASE WHEN raw.received_at < '2024-02-15' THEN 1 WHEN raw.received_at < '2024-03-01' THEN 2 ELSE 3 END AS arrival_run
FROM {{filled_readings}}
