SELECT *, date_diff('microsecond', pickup_ts, dropoff_ts) / 1000000.0 AS gap_seconds
FROM @trips@ t
WHERE dropoff_ts < pickup_ts
