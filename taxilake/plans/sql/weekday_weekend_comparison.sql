SELECT service_type, day_kind, count(DISTINCT trip_date) AS days, count(*) AS trips,
       count(*) / count(DISTINCT trip_date) AS trips_per_day, avg(total_amount) AS mean_total
FROM (SELECT *, CASE WHEN isodow(trip_date) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_kind
      FROM @trips@ t) x
GROUP BY service_type, day_kind
