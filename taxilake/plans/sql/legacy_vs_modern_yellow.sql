WITH old AS (
  SELECT CAST(day(pickup_ts) AS INTEGER) AS d, count(*) AS n, avg(fare_amount) AS f
  FROM @legacy_trips@ l WHERE year(pickup_ts) = 2009 AND month(pickup_ts) = 1 GROUP BY 1
), new AS (
  SELECT CAST(day(pickup_ts) AS INTEGER) AS d, count(*) AS n, avg(fare_amount) AS f
  FROM @yellow_trips@ y WHERE year(pickup_ts) = 2024 AND month(pickup_ts) = 1 GROUP BY 1
)
SELECT CAST(r.range AS INTEGER) AS day_of_month, coalesce(old.n, 0) AS trips_old, coalesce(new.n, 0) AS trips_new,
       old.f AS mean_fare_old, new.f AS mean_fare_new
FROM range(1, 32) r
LEFT JOIN old ON old.d = r.range
LEFT JOIN new ON new.d = r.range
