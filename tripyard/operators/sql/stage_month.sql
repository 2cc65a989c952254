SELECT 'green_taxi_2024_03' AS staging_table, COUNT(*) AS records
FROM (SELECT source_file FROM green_trips UNION ALL SELECT source_file FROM green_trips_legacy) u
WHERE source_file = 'green_tripdata_2024-03.parquet'
