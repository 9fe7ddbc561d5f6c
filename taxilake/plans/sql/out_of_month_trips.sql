SELECT service_type, strftime(pickup_ts, '%Y-%m') AS pickup_month, count(*) AS trips,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM @trips@ t
WHERE pickup_ts < TIMESTAMP '2024-01-01 00:00:00' OR pickup_ts >= TIMESTAMP '2024-02-01 00:00:00'
GROUP BY ALL
