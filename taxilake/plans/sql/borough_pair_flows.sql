SELECT lower(trim(pickup_borough)) AS from_borough, lower(trim(dropoff_borough)) AS to_borough,
       count(*) AS trips, avg(trip_distance) AS mean_distance
FROM @enriched@ e
GROUP BY ALL
