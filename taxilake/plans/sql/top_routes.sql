SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_location_id, dropoff_location_id) AS INTEGER) AS rank,
       pickup_location_id, dropoff_location_id, trips, mean_total
FROM (SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, avg(total_amount) AS mean_total
      FROM @zone_trips@ t
      WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
      GROUP BY ALL) p
ORDER BY trips DESC, pickup_location_id, dropoff_location_id
LIMIT 20
