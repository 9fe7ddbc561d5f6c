SELECT * REPLACE (CAST(trunc(passenger_count) AS INTEGER) AS passenger_count) FROM green_tripdata
