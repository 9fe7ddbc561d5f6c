SELECT t.table_name, t.row_count,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns c
        WHERE c.table_name = t.table_name) AS column_names
FROM (SELECT 'green_tripdata' AS table_name, count(*) AS row_count FROM green_tripdata
      UNION ALL SELECT 'yellow_tripdata', count(*) FROM yellow_tripdata
      UNION ALL SELECT 'yellow_tripdata_legacy', count(*) FROM yellow_tripdata_legacy
      UNION ALL SELECT 'taxi_zone_lookup', count(*) FROM taxi_zone_lookup) t
