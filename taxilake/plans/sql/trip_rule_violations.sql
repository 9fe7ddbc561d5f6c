WITH r AS (
  SELECT 'green' AS service_type, lpep_pickup_datetime IS NULL AS pn, lpep_dropoff_datetime IS NULL AS dn,
         trip_distance IS NULL AS tn, coalesce(trip_distance < 0, false) AS neg
  FROM green_tripdata
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime IS NULL, tpep_dropoff_datetime IS NULL,
         trip_distance IS NULL, coalesce(trip_distance < 0, false)
  FROM yellow_tripdata
), w AS (
  SELECT service_type,
         count(*) FILTER (WHERE pn) AS pickup_null,
         count(*) FILTER (WHERE dn) AS dropoff_null,
         count(*) FILTER (WHERE tn) AS distance_null,
         count(*) FILTER (WHERE neg) AS distance_negative,
         count(*) FILTER (WHERE pn OR dn OR tn OR neg) AS dropped,
         count(*) FILTER (WHERE NOT (pn OR dn OR tn OR neg)) AS kept
  FROM r GROUP BY service_type
)
SELECT service_type, rule, CAST(rows AS BIGINT) AS rows
FROM (UNPIVOT w ON pickup_null, dropoff_null, distance_null, distance_negative, dropped, kept INTO NAME rule VALUE rows)
