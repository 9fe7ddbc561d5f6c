SELECT * FROM @bronze_summary@ s WHERE table_name <> 'taxi_zone_lookup'
