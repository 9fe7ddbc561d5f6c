SELECT * FROM green_tripdata
