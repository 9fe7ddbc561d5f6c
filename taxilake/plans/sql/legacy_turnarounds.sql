WITH trips AS (
  SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM yellow_tripdata_legacy) d
), times AS (
  SELECT id, Start_Lon, Start_Lat, End_Lon, End_Lat,
         TRY_CAST(Trip_Pickup_DateTime AS TIMESTAMP) AS pickup, TRY_CAST(Trip_Dropoff_DateTime AS TIMESTAMP) AS dropoff
  FROM trips
  WHERE TRY_CAST(Trip_Pickup_DateTime AS TIMESTAMP) IS NOT NULL AND TRY_CAST(Trip_Dropoff_DateTime AS TIMESTAMP) IS NOT NULL AND Trip_Distance >= 0
), followed AS (
  SELECT DISTINCT d.id
  FROM times d JOIN times p
    ON p.pickup BETWEEN d.dropoff AND d.dropoff + INTERVAL 15 MINUTE AND p.id <> d.id
   AND NOT (p.Start_Lon = 0 AND p.Start_Lat = 0)
   AND 2 * 6371000 * asin(sqrt(least(1, sin(radians(p.Start_Lat - d.End_Lat) / 2) ** 2
       + cos(radians(d.End_Lat)) * cos(radians(p.Start_Lat)) * sin(radians(p.Start_Lon - d.End_Lon) / 2) ** 2))) <= 500
)
SELECT date_trunc('hour', dropoff) AS dropoff_hour, count(*) AS dropoffs, count(f.id) AS followed
FROM times t LEFT JOIN followed f USING (id)
WHERE NOT (End_Lon = 0 AND End_Lat = 0)
GROUP BY ALL
