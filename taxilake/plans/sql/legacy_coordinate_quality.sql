SELECT trip_date, count(*) AS trips,
       count(*) FILTER (WHERE pu) AS no_pickup_fix,
       count(*) FILTER (WHERE d) AS no_dropoff_fix,
       count(*) FILTER (WHERE pu AND d) AS no_fix
FROM (SELECT trip_date,
             (Start_Lon IS NULL OR Start_Lat IS NULL OR (Start_Lon = 0 AND Start_Lat = 0)) AS pu,
             (End_Lon IS NULL OR End_Lat IS NULL OR (End_Lon = 0 AND End_Lat = 0)) AS d
      FROM @legacy_trips@ l) x
GROUP BY trip_date
