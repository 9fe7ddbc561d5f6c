SELECT trip_date, CAST(rank AS INTEGER) AS rank, pickup_location_id, trips
FROM (
  SELECT trip_date, pickup_location_id, trips,
         row_number() OVER (PARTITION BY trip_date ORDER BY trips DESC, pickup_location_id) AS rank
  FROM (SELECT trip_date, pickup_location_id, count(*) AS trips
        FROM @zone_trips@ t WHERE pickup_location_id IS NOT NULL GROUP BY ALL) d
) r
WHERE rank <= 10
