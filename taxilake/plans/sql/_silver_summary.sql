SELECT 'trips_green' AS table_name, (SELECT count(*) FROM @green_trips@ g) AS row_count,
       'service_type,vendor_id,pickup_ts,dropoff_ts,pickup_location_id,dropoff_location_id,passenger_count,trip_distance,fare_amount,tip_amount,total_amount,payment_type,trip_date' AS column_names
UNION ALL
SELECT 'trips_yellow', (SELECT count(*) FROM @yellow_trips@ y), 'service_type,vendor_id,pickup_ts,dropoff_ts,pickup_location_id,dropoff_location_id,passenger_count,trip_distance,fare_amount,tip_amount,total_amount,payment_type,trip_date'
UNION ALL
SELECT 'dim_taxi_zone', (SELECT count(*) FROM taxi_zone_lookup), 'location_id,borough,zone,service_zone'
UNION ALL
SELECT 'trips_all', (SELECT count(*) FROM @trips@ t), 'service_type,vendor_id,pickup_ts,dropoff_ts,pickup_location_id,dropoff_location_id,passenger_count,trip_distance,fare_amount,tip_amount,total_amount,payment_type,trip_date'
