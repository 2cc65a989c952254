SELECT 'dim_date' AS table_name, 4748 AS records
UNION ALL SELECT 'dim_location', COUNT(*) FROM taxi_zones
UNION ALL SELECT 'dim_payment_type', 7
UNION ALL SELECT 'dim_rate_code', 7
UNION ALL SELECT 'dim_time', 96
UNION ALL SELECT 'dim_trip_type', 3
UNION ALL SELECT 'dim_vendor', 3
UNION ALL SELECT 'fact_trips', 0
