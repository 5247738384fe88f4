SELECT r.emission_id, r.asset_id, r."timestamp", r.methane_level, h.config_id, h.operational_status, h.methane_limit,
       r.methane_level > h.methane_limit AS over_limit
FROM sensor_emissions r
LEFT JOIN {{asset_config_history}} h
    ON h.asset_id = r.asset_id AND h.valid_from <= r."timestamp" AND r."timestamp" < coalesce(h.valid_to, 'infinity')
