SELECT service_type, payment_type, count(*) AS trips, sum(fare_amount) AS fare_sum, sum(total_amount) AS total_sum
FROM @trips@ t
WHERE fare_amount < 0 OR total_amount < 0
GROUP BY ALL
