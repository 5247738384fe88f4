-- Each asset's mean measured methane per hour.
SELECT asset_id, date_trunc('hour', measured_at) AS timestamp_hour, avg(methane_level) AS hourly_methane_level
FROM {{measured_methane}}
GROUP BY ALL
