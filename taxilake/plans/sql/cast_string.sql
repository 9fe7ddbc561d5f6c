SELECT * REPLACE (CAST(VendorID AS VARCHAR) AS VendorID, CAST(payment_type AS VARCHAR) AS payment_type) FROM green_tripdata
