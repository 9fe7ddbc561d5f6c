SELECT trip_date,
       count(*) FILTER (WHERE service_type = 'green') AS green_trips,
       count(*) FILTER (WHERE service_type = 'yellow') AS yellow_trips,
       CASE WHEN count(*) FILTER (WHERE service_type = 'green') > 0
            THEN sum(total_amount) FILTER (WHERE service_type = 'green') END AS green_revenue,
       CASE WHEN count(*) FILTER (WHERE service_type = 'yellow') > 0
            THEN sum(total_amount) FILTER (WHERE service_type = 'yellow') END AS yellow_revenue
FROM @trips@ t
GROUP BY trip_date
