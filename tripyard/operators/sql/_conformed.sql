conformed AS (
    SELECT source_file,
           TRY_CAST(regexp_extract(source_file, 'green_tripdata_(\d{4})-(\d{2})\.parquet', 1) AS INTEGER) * 100
             + TRY_CAST(regexp_extract(source_file, 'green_tripdata_(\d{4})-(\d{2})\.parquet', 2) AS INTEGER) AS file_month,
           CASE WHEN lower(CAST(VendorID AS VARCHAR)) = 'nan' THEN NULL ELSE TRY_CAST(trunc(CAST(VendorID AS DOUBLE)) AS INTEGER) END AS VendorID,
           lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
           CASE WHEN lower(CAST(RatecodeID AS VARCHAR)) = 'nan' THEN NULL ELSE TRY_CAST(trunc(RatecodeID) AS INTEGER) END AS RatecodeID,
           TRY_CAST(PULocationID AS INTEGER) AS PULocationID, TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID,
           CASE WHEN lower(CAST(passenger_count AS VARCHAR)) = 'nan' THEN NULL ELSE TRY_CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count,
           CASE WHEN lower(CAST(trip_distance AS VARCHAR)) = 'nan' THEN NULL ELSE trip_distance END AS trip_distance,
           CASE WHEN lower(CAST(fare_amount AS VARCHAR)) = 'nan' THEN NULL ELSE fare_amount END AS fare_amount,
           CASE WHEN lower(CAST(extra AS VARCHAR)) = 'nan' THEN NULL ELSE extra END AS extra,
           CASE WHEN lower(CAST(mta_tax AS VARCHAR)) = 'nan' THEN NULL ELSE mta_tax END AS mta_tax,
           CASE WHEN lower(CAST(tip_amount AS VARCHAR)) = 'nan' THEN NULL ELSE tip_amount END AS tip_amount,
           CASE WHEN lower(CAST(tolls_amount AS VARCHAR)) = 'nan' THEN NULL ELSE tolls_amount END AS tolls_amount,
           ehail_fee,
           CASE WHEN lower(CAST(improvement_surcharge AS VARCHAR)) = 'nan' THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
           CASE WHEN lower(CAST(total_amount AS VARCHAR)) = 'nan' THEN NULL ELSE total_amount END AS total_amount,
           CASE WHEN lower(CAST(payment_type AS VARCHAR)) = 'nan' THEN NULL ELSE TRY_CAST(trunc(payment_type) AS INTEGER) END AS payment_type,
           CASE WHEN lower(CAST(trip_type AS VARCHAR)) = 'nan' THEN NULL ELSE TRY_CAST(trunc(trip_type) AS INTEGER) END AS trip_type,
           CASE WHEN lower(CAST(congestion_surcharge AS VARCHAR)) = 'nan' THEN NULL ELSE congestion_surcharge END AS congestion_surcharge
    FROM (SELECT * FROM green_trips UNION ALL BY NAME SELECT * FROM green_trips_legacy) u
),
