WITH t AS (
  SELECT service_type, pickup_ts, dropoff_ts FROM (SELECT DISTINCT * FROM @trips@ x) d WHERE dropoff_ts > pickup_ts
), grid AS (
  SELECT s.service_type, h.hour_start
  FROM (VALUES ('green'), ('yellow')) s(service_type)
  CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start) h
), parts AS (
  SELECT g.service_type, hour_start, greatest(pickup_ts, hour_start) AS a, least(dropoff_ts, hour_start + INTERVAL 1 HOUR) AS b
  FROM grid g JOIN t ON t.service_type = g.service_type AND pickup_ts < hour_start + INTERVAL 1 HOUR AND dropoff_ts > hour_start
), under_way AS (
  -- The count is highest at some trip's start.
  SELECT p.service_type, p.hour_start, p.a, count(*) AS n
  FROM (SELECT DISTINCT service_type, hour_start, a FROM parts) p
  JOIN parts q ON q.service_type = p.service_type AND q.hour_start = p.hour_start AND q.a <= p.a AND q.b > p.a
  GROUP BY ALL
)
SELECT service_type, hour_start, coalesce(peak, 0) AS peak_trips, coalesce(mean, 0.0) AS mean_trips
FROM grid
LEFT JOIN (SELECT service_type, hour_start, max(n) AS peak FROM under_way GROUP BY ALL) u USING (service_type, hour_start)
LEFT JOIN (SELECT service_type, hour_start, sum(epoch_us(b) - epoch_us(a)) / 3600e6 AS mean FROM parts GROUP BY ALL) m USING (service_type, hour_start)
