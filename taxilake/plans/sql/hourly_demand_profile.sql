SELECT service_type, CAST(isodow(pickup_ts) AS INTEGER) AS day_of_week,
       CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg(date_diff('microsecond', pickup_ts, dropoff_ts) / 60000000.0) AS mean_minutes
FROM @trips@ t
GROUP BY ALL
