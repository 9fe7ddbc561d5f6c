SELECT location_id, borough, zone, service_zone
FROM (
  SELECT TRY_CAST(trim(LocationID) AS INTEGER) AS location_id,
         Borough AS borough, Zone AS zone, service_zone,
         row_number() OVER (PARTITION BY TRY_CAST(trim(LocationID) AS INTEGER)
                            ORDER BY Zone NULLS LAST, Borough NULLS LAST, service_zone NULLS LAST) AS rn
  FROM taxi_zone_lookup
) z
WHERE rn = 1 AND location_id IS NOT NULL
