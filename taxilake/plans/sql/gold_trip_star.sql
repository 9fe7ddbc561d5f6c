WITH trips AS (
  SELECT *, coalesce(CAST(TRY_CAST(payment_type AS DOUBLE) AS INTEGER), 0) AS payment_key FROM @zone_trips@ z
  UNION ALL
  SELECT *, CASE lower(trim(payment_type)) WHEN 'credit' THEN 1 WHEN 'cash' THEN 2 WHEN 'no charge' THEN 3 WHEN 'dispute' THEN 4 ELSE 0 END
  FROM (SELECT service_type, vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type, trip_date FROM @legacy_trips@ l) o
)
SELECT service_type, CAST(strftime(trip_date, '%Y%m%d') AS INTEGER) AS date_key,
       coalesce(p.location_id, -1) AS pickup_zone_key, coalesce(d.location_id, -1) AS dropoff_zone_key, payment_key,
       passenger_count, trip_distance, fare_amount, tip_amount, total_amount
FROM trips t
LEFT JOIN @zones@ p ON p.location_id = t.pickup_location_id
LEFT JOIN @zones@ d ON d.location_id = t.dropoff_location_id
