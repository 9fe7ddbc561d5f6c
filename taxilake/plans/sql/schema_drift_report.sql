WITH expected(feed, table_name, expected_column) AS (
  VALUES ('green', 'green_tripdata', 'VendorID'), ('green', 'green_tripdata', 'lpep_pickup_datetime'),
         ('green', 'green_tripdata', 'lpep_dropoff_datetime'), ('green', 'green_tripdata', 'PULocationID'),
         ('green', 'green_tripdata', 'DOLocationID'), ('green', 'green_tripdata', 'passenger_count'),
         ('green', 'green_tripdata', 'trip_distance'), ('green', 'green_tripdata', 'fare_amount'),
         ('green', 'green_tripdata', 'tip_amount'), ('green', 'green_tripdata', 'total_amount'),
         ('green', 'green_tripdata', 'payment_type'),
         ('yellow', 'yellow_tripdata', 'VendorID'), ('yellow', 'yellow_tripdata', 'tpep_pickup_datetime'),
         ('yellow', 'yellow_tripdata', 'tpep_dropoff_datetime'), ('yellow', 'yellow_tripdata', 'Passenger_Count'),
         ('yellow', 'yellow_tripdata', 'Trip_Distance'), ('yellow', 'yellow_tripdata', 'fare_amount'),
         ('yellow', 'yellow_tripdata', 'tip_amount'), ('yellow', 'yellow_tripdata', 'total_amount'),
         ('yellow', 'yellow_tripdata', 'payment_type'),
         ('yellow_legacy', 'yellow_tripdata_legacy', 'VendorID'),
         ('yellow_legacy', 'yellow_tripdata_legacy', 'tpep_pickup_datetime'),
         ('yellow_legacy', 'yellow_tripdata_legacy', 'tpep_dropoff_datetime'),
         ('yellow_legacy', 'yellow_tripdata_legacy', 'Passenger_Count'),
         ('yellow_legacy', 'yellow_tripdata_legacy', 'Trip_Distance'),
         ('yellow_legacy', 'yellow_tripdata_legacy', 'fare_amount'),
         ('yellow_legacy', 'yellow_tripdata_legacy', 'tip_amount'),
         ('yellow_legacy', 'yellow_tripdata_legacy', 'total_amount'),
         ('yellow_legacy', 'yellow_tripdata_legacy', 'payment_type')
)
SELECT e.feed, e.expected_column, c.column_name AS found_column,
       CASE c.data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'DATE' THEN 'date'
                        ELSE lower(c.data_type) END AS found_type
FROM expected e
LEFT JOIN information_schema.columns c
  ON c.table_name = e.table_name AND lower(c.column_name) = lower(e.expected_column)
