SELECT service_type, payment_type, count(*) AS trips,
       count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       (count(*) FILTER (WHERE tip_amount > 0)) / count(*) AS tipped_share,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM @trips@ t
WHERE fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY service_type, payment_type
