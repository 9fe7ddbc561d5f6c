SELECT * FROM @bronze_summary@ s
