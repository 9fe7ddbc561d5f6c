SELECT service_type, trip_date, lower(trim(pickup_borough)) AS borough, count(*) AS trips,
       sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM @enriched@ e
GROUP BY ALL
