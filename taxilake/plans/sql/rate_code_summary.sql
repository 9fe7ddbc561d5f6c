SELECT service_type, rate_code, count(*) AS trips, avg(fare_amount) AS mean_fare
FROM (SELECT 'green' AS service_type, CAST(trunc(RatecodeID) AS INTEGER) AS rate_code, fare_amount
      FROM green_tripdata WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0
      UNION ALL
      SELECT 'yellow', CAST(trunc(RatecodeID) AS INTEGER), fare_amount
      FROM yellow_tripdata WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0) r
GROUP BY ALL
