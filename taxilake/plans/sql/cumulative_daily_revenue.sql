SELECT service_type, trip_date, revenue,
       sum(revenue) OVER (PARTITION BY service_type ORDER BY trip_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM (SELECT service_type, trip_date, coalesce(sum(total_amount), 0.0) AS revenue
      FROM @trips@ t GROUP BY ALL) d
