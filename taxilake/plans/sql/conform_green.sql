SELECT * FROM @green_trips@ t
