SELECT *, CAST(NULL AS INTEGER) AS pickup_location_id, CAST(NULL AS INTEGER) AS dropoff_location_id FROM yellow_tripdata_legacy
