WITH responses AS (
    SELECT asset_id, started_at, ended_at, peak_level,
           (SELECT min(raised_at) FROM alert_history a
            WHERE a.asset_id = e.asset_id AND raised_at BETWEEN e.started_at AND e.ended_at + INTERVAL 15 MINUTES) AS alerted_at,
           (SELECT min(j.started_at) FROM maintenance_record j
            WHERE j.asset_id = e.asset_id AND maintenance_type = 'CORRECTIVE'
              AND j.started_at BETWEEN e.started_at AND e.ended_at + INTERVAL 7 DAYS) AS repair_started_at
    FROM {{emission_episodes}} e
)
SELECT *, (epoch_us(alerted_at) - epoch_us(started_at)) / 6e7 AS minutes_to_alert,
       (epoch_us(repair_started_at) - epoch_us(started_at)) / 3.6e9 AS hours_to_repair
FROM responses
