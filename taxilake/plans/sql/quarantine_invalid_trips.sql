SELECT * FROM (
  SELECT *, list_filter([CASE WHEN pickup_ts IS NULL THEN 'pickup_null' END,
                         CASE WHEN dropoff_ts IS NULL THEN 'dropoff_null' END,
                         CASE WHEN trip_distance IS NULL THEN 'distance_null' END,
                         CASE WHEN trip_distance < 0 THEN 'distance_negative' END], lambda x: x IS NOT NULL) AS reasons
  FROM (
    SELECT 'green' AS service_type, CAST(VendorID AS VARCHAR) AS vendor_id,
           lpep_pickup_datetime AS pickup_ts, lpep_dropoff_datetime AS dropoff_ts,
           CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
           CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
           CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(tip_amount AS DOUBLE) AS tip_amount,
           CAST(total_amount AS DOUBLE) AS total_amount, CAST(payment_type AS VARCHAR) AS payment_type,
           CAST(lpep_pickup_datetime AS DATE) AS trip_date
    FROM green_tripdata
    UNION ALL
    SELECT 'yellow', CAST(VendorID AS VARCHAR), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(NULL AS INTEGER), CAST(NULL AS INTEGER),
           CAST(trunc(passenger_count) AS INTEGER), CAST(trip_distance AS DOUBLE),
           CAST(fare_amount AS DOUBLE), CAST(tip_amount AS DOUBLE), CAST(total_amount AS DOUBLE),
           CAST(payment_type AS VARCHAR), CAST(tpep_pickup_datetime AS DATE)
    FROM yellow_tripdata
  ) m
) q
WHERE len(reasons) > 0
