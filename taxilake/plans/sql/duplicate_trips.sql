SELECT *, count(*) AS copies FROM @trips@ t GROUP BY ALL HAVING count(*) >= 2
