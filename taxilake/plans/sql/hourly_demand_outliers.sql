WITH hours AS (
  SELECT s.service_type, h.generate_series AS hour_start
  FROM (VALUES ('green'), ('yellow')) s(service_type),
       generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-31 23:00:00', INTERVAL 1 HOUR) h
), counts AS (
  SELECT service_type, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS trips
  FROM @trips@ t
  WHERE pickup_ts >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_ts < TIMESTAMP '2024-02-01 00:00:00'
  GROUP BY ALL
), filled AS (
  SELECT h.service_type, h.hour_start, coalesce(c.trips, 0) AS trips
  FROM hours h LEFT JOIN counts c ON c.service_type = h.service_type AND c.hour_start = h.hour_start
), others AS (
  SELECT f.service_type, f.hour_start, f.trips,
         avg(o.trips) AS baseline_trips, stddev_samp(o.trips) AS sd, count(*) AS n
  FROM filled f
  JOIN filled o
    ON o.service_type = f.service_type AND isodow(o.hour_start) = isodow(f.hour_start)
   AND hour(o.hour_start) = hour(f.hour_start) AND o.hour_start <> f.hour_start
  GROUP BY f.service_type, f.hour_start, f.trips
)
SELECT service_type, hour_start, trips, baseline_trips, (trips - baseline_trips) / sd AS z
FROM others
WHERE n >= 2 AND sd * sd > 1e-9 AND abs((trips - baseline_trips) / sd) > 3
