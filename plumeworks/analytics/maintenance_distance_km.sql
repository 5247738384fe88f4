SELECT maintenance_id, asset_id, travel_miles, (travel_miles * 1.60934::DOUBLE)::FLOAT AS distance_km
FROM maintenance_record
