WITH t AS (
  SELECT pickup_location_id, date_trunc('hour', pickup_ts) AS hour_start
  FROM @zone_trips@ z
  WHERE pickup_ts >= TIMESTAMP '2024-01-01' AND pickup_ts < TIMESTAMP '2024-02-01' AND pickup_location_id IS NOT NULL
)
SELECT pickup_location_id, h.hour_start, count(t.hour_start) AS trips
FROM (SELECT DISTINCT pickup_location_id FROM t) ids
CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start) h
LEFT JOIN t USING (pickup_location_id, hour_start)
GROUP BY pickup_location_id, h.hour_start
