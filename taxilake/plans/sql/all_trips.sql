SELECT * FROM @trips@ t
