SELECT * FROM @yellow_trips@ t
