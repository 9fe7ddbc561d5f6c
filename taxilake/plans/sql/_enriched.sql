SELECT t.*, p.borough AS pickup_borough, p.zone AS pickup_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       p.service_zone AS pickup_service_zone, d.service_zone AS dropoff_service_zone
FROM @zone_trips@ t
LEFT JOIN @zones@ p ON p.location_id = t.pickup_location_id
LEFT JOIN @zones@ d ON d.location_id = t.dropoff_location_id
