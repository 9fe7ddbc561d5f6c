WITH pickups AS (
  SELECT service_type, vendor_id, pickup_ts AS silent_until, lag(pickup_ts) OVER (PARTITION BY service_type, vendor_id ORDER BY pickup_ts) AS silent_from
  FROM @trips@ t
  WHERE vendor_id IS NOT NULL AND pickup_ts >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_ts < TIMESTAMP '2024-02-01 00:00:00'
)
SELECT service_type, vendor_id, silent_from, silent_until, date_diff('microsecond', silent_from, silent_until) / 60e6 AS silent_minutes
FROM pickups
WHERE silent_until > silent_from + INTERVAL 60 MINUTE
