WITH delays AS (
    SELECT asset_id, (epoch_us(received_at) - epoch_us("timestamp")) / 1e6 AS delay,
           max("timestamp") OVER (PARTITION BY asset_id ORDER BY epoch_us(received_at)
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > "timestamp" AS overtaken
    FROM sensor_emissions
    WHERE "timestamp" IS NOT NULL
)
SELECT asset_id, count(*) AS n_readings, count(*) FILTER (delay > 3600) AS n_late,
       count(*) FILTER (overtaken) AS n_out_of_order,
       list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS median_delay,
       list_sort(list(delay))[(count(*) * 95 + 99) // 100] AS p95_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY asset_id
