SELECT service_type, pickup_location_id, any_value(pickup_borough) AS borough, any_value(pickup_zone) AS zone,
       count(*) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers,
       sum(total_amount) AS revenue, avg(trip_distance) AS mean_distance
FROM @enriched@ e
GROUP BY service_type, pickup_location_id
