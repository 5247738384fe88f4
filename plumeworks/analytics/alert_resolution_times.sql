WITH alerts AS (
    SELECT *, CASE WHEN resolved_at >= raised_at THEN (epoch_us(resolved_at) - epoch_us(raised_at)) / 1e6 END AS took
    FROM (SELECT DISTINCT * FROM alert_history)
    WHERE raised_at IS NOT NULL
)
SELECT date_trunc('month', raised_at) AS month, alert_type, severity, count(*) AS n_alerts,
       count(*) FILTER (resolved_at IS NULL) AS n_open, count(*) FILTER (resolved_at < raised_at) AS n_invalid,
       avg(took) AS mean_seconds,
       list(took ORDER BY took NULLS LAST)[(count(took) * 50 + 99) // 100] AS median_seconds,
       list(took ORDER BY took NULLS LAST)[(count(took) * 90 + 99) // 100] AS p90_seconds
FROM alerts
GROUP BY 1, 2, 3
