WITH files AS (
  SELECT 'green' AS service_type, '2024-01' AS file, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff, trip_distance, total_amount FROM green_tripdata
  UNION ALL SELECT 'green', 'next', lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, total_amount FROM green_tripdata_next
  UNION ALL SELECT 'green', 'reissued', lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, total_amount FROM green_tripdata_reissued
  UNION ALL SELECT 'yellow', '2024-01', tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount FROM yellow_tripdata
  UNION ALL SELECT 'yellow', 'next', tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount FROM yellow_tripdata_next
), days AS (
  SELECT service_type, CAST(pickup AS DATE) AS trip_date,
         count(*) FILTER (file <> '2024-01' OR service_type = 'yellow') AS trips,
         sum(total_amount) FILTER (file <> '2024-01' OR service_type = 'yellow') AS revenue,
         count(*) FILTER (file = 'next') AS in_next,
         list_sort(list(total_amount) FILTER (file = '2024-01')) AS before,
         list_sort(list(total_amount) FILTER (file = 'reissued')) AS after
  FROM files
  WHERE pickup IS NOT NULL AND dropoff IS NOT NULL AND trip_distance >= 0
  GROUP BY ALL
)
SELECT service_type, trip_date, trips, revenue,
       CASE WHEN service_type = 'green' AND before IS DISTINCT FROM after THEN '2024-01 reissued'
            WHEN in_next > 0 THEN '2024-02' ELSE '2024-01' END AS last_changed
FROM days
WHERE trips > 0
