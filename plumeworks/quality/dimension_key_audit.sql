WITH mentions(dimension, id, listed) AS (
    SELECT 'asset', asset_id, false FROM sensor_emissions
    UNION ALL SELECT 'site', site_id, false FROM sensor_emissions
    UNION ALL SELECT 'asset', asset_id, true FROM asset
    UNION ALL SELECT 'site', site_id, true FROM site_info
), counts AS (
    SELECT dimension, id, count(*) FILTER (listed) AS n_listed, count(*) FILTER (NOT listed) AS n_readings
    FROM mentions GROUP BY ALL
)
SELECT dimension, id,
       CASE WHEN id IS NULL THEN 'NULL_ID' WHEN n_listed = 0 THEN 'UNLISTED'
            WHEN n_listed > 1 THEN 'REPEATED' WHEN n_readings = 0 THEN 'UNUSED' END AS problem,
       n_listed, n_readings, if(problem = 'REPEATED', n_readings * (n_listed - 1), 0) AS n_extra_rows
FROM counts
WHERE problem IS NOT NULL
