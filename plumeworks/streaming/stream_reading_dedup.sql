SELECT DISTINCT * EXCLUDE (received_at) FROM sensor_emissions
