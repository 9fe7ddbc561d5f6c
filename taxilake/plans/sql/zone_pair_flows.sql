SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
       avg(trip_distance) AS mean_distance, avg(total_amount) AS mean_total
FROM @zone_trips@ t
GROUP BY ALL
