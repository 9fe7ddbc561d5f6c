SELECT service_type, lower(trim(pickup_borough)) AS borough, count(*) AS trips,
       sum(total_amount) AS revenue, avg(trip_distance) AS mean_distance
FROM @enriched@ e
GROUP BY ALL
