SELECT trip_date, count(*) AS rows FROM @trips@ t GROUP BY trip_date
