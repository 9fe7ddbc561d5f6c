SELECT * FROM yellow_tripdata
ORDER BY VendorID NULLS FIRST, tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST,
         passenger_count NULLS FIRST, trip_distance NULLS FIRST, RatecodeID NULLS FIRST,
         store_and_fwd_flag NULLS FIRST, PULocationID NULLS FIRST, DOLocationID NULLS FIRST,
         payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
         tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
         total_amount NULLS FIRST, congestion_surcharge NULLS FIRST, Airport_fee NULLS FIRST
LIMIT 20
