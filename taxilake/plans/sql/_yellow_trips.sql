SELECT 'yellow' AS service_type,
       CAST(VendorID AS VARCHAR) AS vendor_id,
       tpep_pickup_datetime AS pickup_ts,
       tpep_dropoff_datetime AS dropoff_ts,
       CAST(NULL AS INTEGER) AS pickup_location_id,
       CAST(NULL AS INTEGER) AS dropoff_location_id,
       CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DOUBLE) AS trip_distance,
       CAST(fare_amount AS DOUBLE) AS fare_amount,
       CAST(tip_amount AS DOUBLE) AS tip_amount,
       CAST(total_amount AS DOUBLE) AS total_amount,
       CAST(payment_type AS VARCHAR) AS payment_type,
       CAST(tpep_pickup_datetime AS DATE) AS trip_date
FROM yellow_tripdata
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0
