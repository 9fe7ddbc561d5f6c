SELECT * FROM (
  SELECT * EXCLUDE (side), count(*) FILTER (side = 1) AS first_copies, count(*) FILTER (side = 2) AS reissued_copies
  FROM (SELECT *, 1 AS side FROM green_tripdata UNION ALL SELECT *, 2 FROM green_tripdata_reissued) b
  GROUP BY ALL
) c
WHERE first_copies <> reissued_copies
