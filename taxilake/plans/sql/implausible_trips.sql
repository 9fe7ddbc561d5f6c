WITH h AS (
  SELECT service_type, trip_distance, date_diff('microsecond', pickup_ts, dropoff_ts) / 3600000000.0 AS hours
  FROM @trips@ t
), w AS (
  SELECT service_type,
         count(*) FILTER (WHERE hours > 24) AS duration_over_24h,
         count(*) FILTER (WHERE trip_distance > 1000) AS distance_over_1000mi,
         count(*) FILTER (WHERE hours > 0 AND trip_distance / hours > 100) AS speed_over_100mph
  FROM h GROUP BY service_type
)
SELECT service_type, rule, CAST(trips AS BIGINT) AS trips
FROM (UNPIVOT w ON duration_over_24h, distance_over_1000mi, speed_over_100mph INTO NAME rule VALUE trips)
