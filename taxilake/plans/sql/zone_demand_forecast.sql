WITH days AS (
  SELECT count(*) AS n
  FROM generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-31 00:00:00', INTERVAL 1 DAY) g
  WHERE isodow(g.generate_series) = isodow(DATE '2024-02-01')
), trips AS (
  SELECT * FROM @zone_trips@ t
  WHERE pickup_ts >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_ts < TIMESTAMP '2024-02-01 00:00:00'
), grid AS (
  SELECT z.pickup_location_id, h.generate_series AS hour
  FROM (SELECT DISTINCT pickup_location_id FROM trips WHERE pickup_location_id IS NOT NULL) z, generate_series(0, 23) h
)
SELECT g.pickup_location_id AS location_id, TIMESTAMP '2024-02-01 00:00:00' + to_hours(g.hour) AS hour_start,
       count(t.pickup_ts) / (SELECT n FROM days) AS forecast_trips
FROM grid g LEFT JOIN trips t
  ON t.pickup_location_id = g.pickup_location_id AND hour(t.pickup_ts) = g.hour AND isodow(t.pickup_ts) = isodow(DATE '2024-02-01')
GROUP BY ALL
