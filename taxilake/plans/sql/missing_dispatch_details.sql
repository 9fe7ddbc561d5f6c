SELECT service_type, trip_date, vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE passenger_count IS NULL AND RatecodeID IS NULL AND store_and_fwd_flag IS NULL) AS missing_trips
FROM (SELECT 'green' AS service_type, CAST(lpep_pickup_datetime AS DATE) AS trip_date, CAST(VendorID AS VARCHAR) AS vendor_id,
             passenger_count, RatecodeID, store_and_fwd_flag
      FROM green_tripdata WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0
      UNION ALL
      SELECT 'yellow', CAST(tpep_pickup_datetime AS DATE), CAST(VendorID AS VARCHAR), passenger_count, RatecodeID, store_and_fwd_flag
      FROM yellow_tripdata WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0) s
GROUP BY ALL
