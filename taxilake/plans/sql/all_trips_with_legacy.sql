SELECT * FROM @trips@ t
UNION ALL
SELECT service_type, vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type, trip_date FROM @legacy_trips@ l
