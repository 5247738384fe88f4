-- Each asset's highest methane level per distinct time.
SELECT asset_id, measured_at, max(methane_level) AS level FROM {{measured_methane}} GROUP BY ALL
