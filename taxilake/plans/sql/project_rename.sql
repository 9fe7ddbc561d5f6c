SELECT VendorID AS vendor_id, lpep_pickup_datetime AS pickup_ts, lpep_dropoff_datetime AS dropoff_ts,
       trip_distance, total_amount
FROM green_tripdata
