SELECT service_type, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, count(*) AS trips,
       sum(trip_distance) / sum(date_diff('microsecond', pickup_ts, dropoff_ts) / 3600000000.0) AS mph
FROM @trips@ t
WHERE dropoff_ts > pickup_ts AND trip_distance > 0
GROUP BY ALL
