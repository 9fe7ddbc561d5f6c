SELECT * FROM @green_trips@ g
UNION ALL
SELECT * FROM @yellow_trips@ y
