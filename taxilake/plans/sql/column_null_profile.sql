WITH nulls AS (
  SELECT 'green_tripdata' AS table_name, column_name, null_count
  FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM green_tripdata) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'yellow_tripdata', column_name, null_count
  FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM yellow_tripdata) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'yellow_tripdata_legacy', column_name, null_count
  FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM yellow_tripdata_legacy) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'taxi_zone_lookup', column_name, null_count
  FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM taxi_zone_lookup) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
), counts AS (
  SELECT 'green_tripdata' AS table_name, count(*) AS row_count FROM green_tripdata
  UNION ALL SELECT 'yellow_tripdata', count(*) FROM yellow_tripdata
  UNION ALL SELECT 'yellow_tripdata_legacy', count(*) FROM yellow_tripdata_legacy
  UNION ALL SELECT 'taxi_zone_lookup', count(*) FROM taxi_zone_lookup
)
SELECT n.table_name, n.column_name, CAST(c.ordinal_position AS INTEGER) AS column_position,
       CAST(n.null_count AS BIGINT) AS null_count, k.row_count
FROM nulls n
JOIN information_schema.columns c ON c.table_name = n.table_name AND c.column_name = n.column_name
JOIN counts k ON k.table_name = n.table_name
