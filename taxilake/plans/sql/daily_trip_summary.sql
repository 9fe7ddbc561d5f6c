SELECT service_type, trip_date, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers,
       sum(trip_distance) AS distance_sum, sum(fare_amount) AS fare_sum,
       sum(tip_amount) AS tip_sum, sum(total_amount) AS total_sum
FROM @trips@ t
GROUP BY service_type, trip_date
