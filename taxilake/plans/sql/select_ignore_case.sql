SELECT passenger_count AS Passenger_Count, trip_distance AS Trip_Distance FROM yellow_tripdata
