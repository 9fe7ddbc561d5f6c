SELECT service_type, trip_date, pickup_location_id, count(*) AS trips,
       sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM @zone_trips@ t
GROUP BY service_type, trip_date, pickup_location_id
