SELECT *, CAST(tpep_pickup_datetime AS DATE) AS trip_date FROM yellow_tripdata
