WITH listed AS (SELECT inspector_id, max(certified_until) AS certified_until FROM {{inspector_records}} GROUP BY 1)
SELECT c.inspector_id, l.inspector_id IS NOT NULL AS is_listed, certified_until, count(*) AS n_calibrations,
       count(DISTINCT asset_id) AS n_assets,
       count(*) FILTER (certified_until IS NULL OR calibrated_at::DATE > certified_until) AS n_uncertified
FROM (SELECT DISTINCT * FROM calibration_records) c
LEFT JOIN listed l ON l.inspector_id = c.inspector_id
GROUP BY 1, 2, 3
