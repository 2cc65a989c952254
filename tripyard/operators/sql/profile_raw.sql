SELECT source_file, COUNT(*) AS row_count,
       ['VendorID', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'store_and_fwd_flag', 'RatecodeID', 'PULocationID',
        'DOLocationID', 'passenger_count', 'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
        'tolls_amount', 'ehail_fee', 'improvement_surcharge', 'total_amount', 'payment_type', 'trip_type',
        'congestion_surcharge'] AS columns,
       MIN(lpep_pickup_datetime) AS min_pickup, MAX(lpep_pickup_datetime) AS max_pickup
FROM green_trips GROUP BY source_file
UNION ALL
SELECT source_file, COUNT(*),
       ['VendorID', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'store_and_fwd_flag', 'RatecodeID', 'PULocationID',
        'DOLocationID', 'passenger_count', 'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
        'tolls_amount', 'ehail_fee', 'improvement_surcharge', 'total_amount', 'payment_type', 'trip_type'],
       MIN(lpep_pickup_datetime), MAX(lpep_pickup_datetime)
FROM green_trips_legacy GROUP BY source_file
ORDER BY source_file
