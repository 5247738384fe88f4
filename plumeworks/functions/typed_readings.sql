-- Raw readings with the flow rate as a number, and the label and score that cleaning gives the status.
SELECT *,
       CASE WHEN regexp_full_match(flow_rate, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(flow_rate AS DOUBLE) END AS flow,
       coalesce(nullif(alert_status, ''), 'UNKNOWN') AS status,
       (CASE alert_status WHEN 'NORMAL' THEN 1.0 WHEN 'WARNING' THEN 0.7 WHEN 'CRITICAL' THEN 0.3 ELSE 0.5 END)::DOUBLE AS score
FROM sensor_emissions
