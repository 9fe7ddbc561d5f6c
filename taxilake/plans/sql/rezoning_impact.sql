WITH t AS (
  SELECT pickup_location_id AS id, total_amount,
         (SELECT max(landing_month) FROM taxi_zone_lookup_monthly m WHERE m.landing_month <= strftime(z.pickup_ts, '%Y-%m')) AS own,
         (SELECT max(landing_month) FROM taxi_zone_lookup_monthly) AS latest
  FROM @zone_trips@ z
)
SELECT lower(trim(a.borough, E' \t\n\r')) AS own_borough, lower(trim(b.borough, E' \t\n\r')) AS latest_borough,
       count(*) AS trips, sum(total_amount) AS revenue
FROM t
LEFT JOIN @zones_monthly@ a ON a.landing_month = own AND a.location_id = id
LEFT JOIN @zones_monthly@ b ON b.landing_month = latest AND b.location_id = id
GROUP BY 1, 2
