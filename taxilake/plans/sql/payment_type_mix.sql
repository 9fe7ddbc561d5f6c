SELECT service_type, payment_type, trips,
       trips / sum(trips) OVER (PARTITION BY service_type) AS share, total_sum
FROM (SELECT service_type, payment_type, count(*) AS trips, sum(total_amount) AS total_sum
      FROM @trips@ t GROUP BY ALL) g
