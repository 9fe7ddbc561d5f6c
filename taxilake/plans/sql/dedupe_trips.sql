SELECT DISTINCT * FROM @trips@ t
