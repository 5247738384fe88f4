SELECT d.date, d.asset_id, d.asset_name, d.asset_type, d.operational_status, r.regulation_id, r.pollutant, r.daily_limit,
       CASE r.pollutant WHEN 'METHANE' THEN avg_methane_level WHEN 'CO2' THEN avg_co2_level WHEN 'NOX' THEN avg_nox_level END AS daily_level
FROM {{gold_daily_asset_emissions}} d
JOIN (SELECT DISTINCT * FROM compliance_regulations) r
    ON d.date::DATE BETWEEN coalesce(r.effective_from, '-infinity') AND coalesce(r.effective_to, 'infinity')
WHERE d.asset_id IS NOT NULL AND (r.asset_type IS NULL OR r.asset_type = d.asset_type) AND daily_level - r.daily_limit > 1e-9
