WITH used AS (
  SELECT service_type, 'pickup' AS role, pickup_location_id AS location_id FROM @zone_trips@ a
  UNION ALL
  SELECT service_type, 'dropoff', dropoff_location_id FROM @zone_trips@ b
), known AS (
  SELECT DISTINCT TRY_CAST(trim(LocationID) AS INTEGER) AS location_id FROM taxi_zone_lookup
  WHERE TRY_CAST(trim(LocationID) AS INTEGER) IS NOT NULL
)
SELECT service_type, role, location_id, count(*) AS trips
FROM used
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM known)
GROUP BY ALL
