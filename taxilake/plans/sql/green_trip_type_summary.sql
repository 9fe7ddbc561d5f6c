SELECT trip_date, trip_kind, count(*) AS trips, avg(total_amount) AS mean_total
FROM (SELECT CAST(lpep_pickup_datetime AS DATE) AS trip_date,
             CASE WHEN trip_type = 1 THEN 'street_hail' WHEN trip_type = 2 THEN 'dispatch' ELSE 'unknown' END AS trip_kind,
             total_amount
      FROM green_tripdata WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0) g
GROUP BY ALL
