SELECT service_type, lower(trim(pickup_borough)) AS borough, count(*) AS trips,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM @enriched@ e
WHERE trip_distance > 0 AND fare_amount > 0
GROUP BY ALL
