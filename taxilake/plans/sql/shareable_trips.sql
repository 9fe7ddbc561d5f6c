WITH t AS (
  SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM @zone_trips@ z) d
  WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
), shared AS (
  SELECT DISTINCT a.id
  FROM t a JOIN t b ON a.pickup_location_id = b.pickup_location_id AND a.dropoff_location_id = b.dropoff_location_id
   AND a.id <> b.id AND b.pickup_ts BETWEEN a.pickup_ts - INTERVAL 5 MINUTE AND a.pickup_ts + INTERVAL 5 MINUTE
)
SELECT trip_date, pickup_location_id, count(*) AS trips, count(s.id) AS shareable_trips
FROM t LEFT JOIN shared s USING (id)
GROUP BY trip_date, pickup_location_id
