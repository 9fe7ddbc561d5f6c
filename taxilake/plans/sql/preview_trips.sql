SELECT * FROM @trips@ t ORDER BY service_type NULLS FIRST, vendor_id NULLS FIRST, pickup_ts NULLS FIRST, dropoff_ts NULLS FIRST, pickup_location_id NULLS FIRST, dropoff_location_id NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST, fare_amount NULLS FIRST, tip_amount NULLS FIRST, total_amount NULLS FIRST, payment_type NULLS FIRST, trip_date NULLS FIRST LIMIT 20
