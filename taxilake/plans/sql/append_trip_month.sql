SELECT *, '2024-01' AS source_month FROM @trips@ t
