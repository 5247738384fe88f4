WITH asset_loads AS (
    SELECT site_id, "timestamp"::DATE AS production_date, asset_id, avg(methane_level * flow_rate) AS asset_load
    FROM {{silver_sensor_emissions}}
    WHERE asset_id IS NOT NULL AND methane_level >= 0 AND flow_rate >= 0
    GROUP BY ALL
), site_loads AS (
    SELECT site_id, production_date, sum(asset_load) AS site_load FROM asset_loads GROUP BY ALL
), volumes AS (
    SELECT * FROM gas_production
    QUALIFY row_number() OVER (PARTITION BY site_id, production_date ORDER BY production_id DESC NULLS LAST, gas_volume DESC NULLS LAST) = 1
)
SELECT date_trunc('month', production_date)::TIMESTAMPTZ AS month, site_id, count(*) AS n_days,
       sum(site_load) AS methane_load, sum(v.gas_volume) AS gas_volume, sum(site_load) / nullif(sum(v.gas_volume), 0) AS intensity
FROM site_loads JOIN volumes v USING (site_id, production_date)
WHERE v.gas_volume >= 0
GROUP BY 1, 2
