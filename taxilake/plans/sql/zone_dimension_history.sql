WITH files AS (
  SELECT landing_month, row_number() OVER (ORDER BY landing_month) AS nth
  FROM (SELECT DISTINCT landing_month FROM taxi_zone_lookup_monthly) m
), runs AS (
  SELECT z.*, nth - row_number() OVER (PARTITION BY location_id, borough, zone, service_zone ORDER BY nth) AS run
  FROM @zones_monthly@ z JOIN files USING (landing_month)
)
SELECT location_id, borough, zone, service_zone, min(landing_month) AS first_month, max(landing_month) AS last_month
FROM runs
GROUP BY location_id, borough, zone, service_zone, run
