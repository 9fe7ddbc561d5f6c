SELECT * FROM green_tripdata WHERE trip_distance >= 0
