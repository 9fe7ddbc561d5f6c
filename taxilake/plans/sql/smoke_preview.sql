SELECT * FROM green_tripdata
ORDER BY VendorID NULLS FIRST, lpep_pickup_datetime NULLS FIRST, lpep_dropoff_datetime NULLS FIRST,
         store_and_fwd_flag NULLS FIRST, RatecodeID NULLS FIRST, PULocationID NULLS FIRST,
         DOLocationID NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
         fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST,
         tolls_amount NULLS FIRST, ehail_fee NULLS FIRST, improvement_surcharge NULLS FIRST,
         total_amount NULLS FIRST, payment_type NULLS FIRST, trip_type NULLS FIRST,
         congestion_surcharge NULLS FIRST
LIMIT 20
