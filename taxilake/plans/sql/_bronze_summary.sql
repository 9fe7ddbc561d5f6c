SELECT 'green_tripdata' AS table_name, (SELECT count(*) FROM green_tripdata) AS row_count,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = 'green_tripdata') AS column_names
UNION ALL
SELECT 'yellow_tripdata', (SELECT count(*) FROM yellow_tripdata),
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = 'yellow_tripdata')
UNION ALL
SELECT 'taxi_zone_lookup', (SELECT count(*) FROM taxi_zone_lookup),
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = 'taxi_zone_lookup')
