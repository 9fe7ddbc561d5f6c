SELECT service_type, passenger_count, count(*) AS trips FROM @trips@ t GROUP BY ALL
