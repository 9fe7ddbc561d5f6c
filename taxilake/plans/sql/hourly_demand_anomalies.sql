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
), usual AS (
  SELECT *, avg(trips) OVER (PARTITION BY service_type, isodow(hour_start), hour(hour_start)) AS mean_trips
  FROM filled
), spread AS (
  SELECT service_type, stddev_pop(trips - mean_trips) AS sd FROM usual GROUP BY service_type
)
SELECT service_type, hour_start, trips, mean_trips, (trips - mean_trips) / sd AS z
FROM usual JOIN spread USING (service_type)
WHERE sd > 0 AND abs((trips - mean_trips) / sd) > 3
