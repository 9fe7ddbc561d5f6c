SELECT 'green' AS service_type,
       CAST(VendorID AS VARCHAR) AS vendor_id,
       lpep_pickup_datetime AS pickup_ts,
       lpep_dropoff_datetime AS dropoff_ts,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DOUBLE) AS trip_distance,
       CAST(fare_amount AS DOUBLE) AS fare_amount,
       CAST(tip_amount AS DOUBLE) AS tip_amount,
       CAST(total_amount AS DOUBLE) AS total_amount,
       CAST(payment_type AS VARCHAR) AS payment_type,
       CAST(lpep_pickup_datetime AS DATE) AS trip_date
FROM green_tripdata
WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0
