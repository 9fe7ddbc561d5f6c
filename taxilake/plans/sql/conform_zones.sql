SELECT CAST(trim(LocationID) AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zone_lookup
