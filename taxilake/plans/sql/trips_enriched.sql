SELECT service_type, vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type, trip_date, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone FROM @enriched@ e
