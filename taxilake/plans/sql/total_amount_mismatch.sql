WITH d AS (
  SELECT 'green' AS service_type, total_amount,
         total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
                         + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
                         + coalesce(congestion_surcharge, 0)) AS diff
  FROM green_tripdata
  UNION ALL
  SELECT 'yellow', total_amount,
         total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
                         + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
                         + coalesce(congestion_surcharge, 0) + coalesce(Airport_fee, 0))
  FROM yellow_tripdata
)
SELECT service_type, count(total_amount) AS rows_checked,
       count(*) FILTER (WHERE total_amount IS NOT NULL AND abs(diff) > 0.005) AS rows_mismatched,
       coalesce(sum(diff) FILTER (WHERE total_amount IS NOT NULL AND abs(diff) > 0.005), 0.0) AS difference_sum
FROM d
GROUP BY service_type
