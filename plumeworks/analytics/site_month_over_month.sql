WITH months AS (
    SELECT *, total_alerts / total_measurements AS alert_rate FROM {{gold_monthly_site_emissions}} WHERE month IS NOT NULL
)
SELECT m.month, m.site_id, m.site_name, m.site_type, m.location, m.avg_methane_level,
       p.avg_methane_level AS previous_methane_level, m.avg_methane_level / nullif(p.avg_methane_level, 0) AS methane_ratio,
       m.alert_rate, p.alert_rate AS previous_alert_rate
FROM months m
LEFT JOIN months p
    ON p.month + INTERVAL 1 MONTH = m.month AND p.site_id IS NOT DISTINCT FROM m.site_id
   AND p.site_name IS NOT DISTINCT FROM m.site_name AND p.site_type IS NOT DISTINCT FROM m.site_type
   AND p.location IS NOT DISTINCT FROM m.location
