SELECT service_type, trip_date, count(*) AS trips,
       count(*) FILTER (WHERE f = 'Y') AS held_trips,
       count(*) FILTER (WHERE f IS NULL OR f NOT IN ('Y', 'N')) AS unknown_trips
FROM (SELECT 'green' AS service_type, CAST(lpep_pickup_datetime AS DATE) AS trip_date, upper(trim(store_and_fwd_flag)) AS f
      FROM green_tripdata WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0
      UNION ALL
      SELECT 'yellow', CAST(tpep_pickup_datetime AS DATE), upper(trim(store_and_fwd_flag))
      FROM yellow_tripdata WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0) s
GROUP BY ALL
