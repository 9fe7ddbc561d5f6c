WITH b AS (
  SELECT service_type,
         CASE WHEN m < 0 THEN 'negative' WHEN m < 5 THEN '0-5' WHEN m < 10 THEN '5-10'
              WHEN m < 20 THEN '10-20' WHEN m < 30 THEN '20-30' WHEN m < 60 THEN '30-60'
              WHEN m < 180 THEN '60-180' ELSE '180+' END AS bucket
  FROM (SELECT service_type, date_diff('microsecond', pickup_ts, dropoff_ts) / 60000000.0 AS m FROM @trips@ t) x
),
grid AS (
  SELECT s.service_type, k.bucket
  FROM (VALUES ('green'), ('yellow')) s(service_type),
       (VALUES ('negative'), ('0-5'), ('5-10'), ('10-20'), ('20-30'), ('30-60'), ('60-180'), ('180+')) k(bucket)
)
SELECT grid.service_type, grid.bucket, count(b.bucket) AS trips
FROM grid LEFT JOIN b ON b.service_type = grid.service_type AND b.bucket = grid.bucket
GROUP BY grid.service_type, grid.bucket
