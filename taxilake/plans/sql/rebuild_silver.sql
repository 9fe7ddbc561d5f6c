SELECT * FROM @silver_summary@ s
