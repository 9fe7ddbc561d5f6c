SELECT service_type, regr_count(fare_amount, trip_distance) AS n,
       regr_intercept(fare_amount, trip_distance) AS intercept,
       regr_slope(fare_amount, trip_distance) AS slope,
       regr_r2(fare_amount, trip_distance) AS r2
FROM @trips@ t
WHERE fare_amount > 0 AND trip_distance > 0 AND trip_distance <= 100
GROUP BY service_type
