SELECT upper(trim(payment_type)) AS payment_kind, count(*) AS trips,
       sum(tip_amount) AS tip_sum, sum(total_amount) AS total_sum
FROM @legacy_trips@ l
GROUP BY ALL
