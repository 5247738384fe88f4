SELECT r.asset_id, h.config_id, h.operational_status,
       min(r."timestamp") AS first_seen_at, max(r."timestamp") AS last_seen_at, count(*) AS n_readings,
       count(*) FILTER (r.methane_level > h.methane_limit) AS n_over_limit,
       avg(r.methane_level * r.flow) AS methane_load
FROM {{typed_readings}} r
JOIN {{asset_config_history}} h
    ON h.asset_id = r.asset_id AND h.valid_from <= r."timestamp" AND r."timestamp" < coalesce(h.valid_to, 'infinity')
WHERE h.operational_status IN ('STANDBY', 'RETIRED') AND r.flow > 0 AND r.methane_level > 0 AND r.methane_level != 999.9
GROUP BY ALL
