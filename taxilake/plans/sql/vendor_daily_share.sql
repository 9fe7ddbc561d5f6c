SELECT trip_date, service_type, vendor_id, trips,
       trips / sum(trips) OVER (PARTITION BY trip_date, service_type) AS share
FROM (SELECT trip_date, service_type, vendor_id, count(*) AS trips FROM @trips@ t GROUP BY ALL) g
