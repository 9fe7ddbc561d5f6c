WITH trips AS (
  SELECT t.service_type, t.trip_date, lower(trim(z.borough)) AS pickup_borough, t.pickup_location_id, t.total_amount
  FROM @zone_trips@ t LEFT JOIN @zones@ z ON z.location_id = t.pickup_location_id
)
SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS service_type, CAST(NULL AS DATE) AS trip_date, CAST(NULL AS VARCHAR) AS pickup_borough,
       CAST(NULL AS INTEGER) AS pickup_location_id, count(*) AS trips, sum(total_amount) AS revenue FROM trips
UNION ALL
SELECT 'service', service_type, NULL, NULL, NULL, count(*), sum(total_amount) FROM trips GROUP BY ALL
UNION ALL
SELECT 'day', service_type, trip_date, NULL, NULL, count(*), sum(total_amount) FROM trips GROUP BY ALL
UNION ALL
SELECT 'borough', service_type, trip_date, pickup_borough, NULL, count(*), sum(total_amount) FROM trips GROUP BY ALL
UNION ALL
SELECT 'zone', service_type, trip_date, pickup_borough, pickup_location_id, count(*), sum(total_amount) FROM trips GROUP BY ALL
