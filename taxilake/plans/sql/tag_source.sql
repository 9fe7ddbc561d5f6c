SELECT *, 'green' AS service_type FROM green_tripdata
