WITH enriched AS (
    SELECT r.*, s.site_name, s.site_type, s.location
    FROM {{stream_silver_cleaning}} r
    LEFT JOIN asset a ON a.asset_id = r.asset_id
    LEFT JOIN site_info s ON s.site_id = r.site_id
)
SELECT * FROM {{monthly_site_summary}}
