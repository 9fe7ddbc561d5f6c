SELECT 'bronze' AS layer, * FROM @bronze_summary@ b
UNION ALL
SELECT 'silver' AS layer, * FROM @silver_summary@ s
