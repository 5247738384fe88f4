SELECT *, count(*) OVER w AS n_baseline_hours, avg(hourly_methane_level) OVER w AS baseline_mean,
       stddev_samp(hourly_methane_level) OVER w AS baseline_stddev,
       (hourly_methane_level - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM {{hourly_methane}}
WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp_hour RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY n_baseline_hours >= 12 AND baseline_stddev > 0.001 AND z_score > 3
