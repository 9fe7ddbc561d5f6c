SELECT service_type, trip_date, direction, count(*) AS trips,
       avg(total_amount) AS mean_total, avg(trip_distance) AS mean_distance
FROM (
  SELECT *, CASE WHEN lower(trim(pickup_service_zone)) = 'airports' THEN 'from_airport'
                 WHEN lower(trim(dropoff_service_zone)) = 'airports' THEN 'to_airport' END AS direction
  FROM @enriched@ e
) x
WHERE direction IS NOT NULL
GROUP BY service_type, trip_date, direction
