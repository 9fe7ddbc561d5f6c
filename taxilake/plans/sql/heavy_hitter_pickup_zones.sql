WITH z AS (
  SELECT pickup_location_id, count(*) AS est_trips FROM @zone_trips@ t
  WHERE pickup_location_id IS NOT NULL GROUP BY 1
)
SELECT pickup_location_id, est_trips FROM z
WHERE est_trips >= 0.01 * (SELECT sum(est_trips) FROM z)
