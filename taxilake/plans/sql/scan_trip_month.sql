SELECT * FROM yellow_tripdata
