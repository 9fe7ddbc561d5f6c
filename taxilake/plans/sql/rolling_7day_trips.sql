SELECT service_type, trip_date, trips,
       CAST(sum(trips) OVER (PARTITION BY service_type ORDER BY trip_date
                             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM (SELECT service_type, trip_date, count(*) AS trips FROM @trips@ t GROUP BY ALL) d
