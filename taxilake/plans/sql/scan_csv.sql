SELECT * FROM taxi_zone_lookup
