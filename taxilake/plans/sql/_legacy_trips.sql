SELECT * FROM (
  SELECT 'yellow' AS service_type,
         CAST(vendor_name AS VARCHAR) AS vendor_id,
         try_strptime(Trip_Pickup_DateTime, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS pickup_ts,
         try_strptime(Trip_Dropoff_DateTime, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS dropoff_ts,
         CAST(NULL AS INTEGER) AS pickup_location_id,
         CAST(NULL AS INTEGER) AS dropoff_location_id,
         CAST(Passenger_Count AS INTEGER) AS passenger_count,
         CAST(Trip_Distance AS DOUBLE) AS trip_distance,
         CAST(Fare_Amt AS DOUBLE) AS fare_amount,
         CAST(Tip_Amt AS DOUBLE) AS tip_amount,
         CAST(Total_Amt AS DOUBLE) AS total_amount,
         CAST(Payment_Type AS VARCHAR) AS payment_type,
         CAST(try_strptime(Trip_Pickup_DateTime, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS DATE) AS trip_date,
         Start_Lon, Start_Lat, End_Lon, End_Lat
  FROM yellow_tripdata_legacy
) l
WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND trip_distance >= 0
