SELECT service_type, date_trunc('hour', pickup_ts) AS window_start, count(*) AS trips, sum(total_amount) AS revenue
FROM @trips@ t
GROUP BY ALL
