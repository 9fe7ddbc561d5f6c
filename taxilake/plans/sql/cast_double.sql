SELECT * REPLACE (CAST(Passenger_Count AS DOUBLE) AS Passenger_Count) FROM yellow_tripdata_legacy
