raw AS (
    SELECT source_file, CAST(VendorID AS DOUBLE) AS vendor_d, lpep_pickup_datetime AS pickup,
           lpep_dropoff_datetime AS dropoff, RatecodeID AS rate_d, CAST(PULocationID AS DOUBLE) AS pu_d,
           CAST(DOLocationID AS DOUBLE) AS do_d, passenger_count AS pax_d, trip_distance AS dist_d,
           fare_amount AS fare_d, tip_amount AS tip_d, total_amount AS total_d, payment_type AS pay_d
    FROM green_trips
    UNION ALL
    SELECT source_file, CAST(VendorID AS DOUBLE), lpep_pickup_datetime, lpep_dropoff_datetime, RatecodeID,
           CAST(PULocationID AS DOUBLE), CAST(DOLocationID AS DOUBLE), passenger_count, trip_distance,
           fare_amount, tip_amount, total_amount, payment_type
    FROM green_trips_legacy
),
-- NaN is detected through its text form: Parquet statistics omit NaN, and an
-- engine that trusts them may fold an isnan() test away.
typed AS (
    SELECT source_file,
           TRY_CAST(regexp_extract(source_file, 'green_tripdata_(\d{4})-(\d{2})\.parquet', 1) AS INTEGER) * 100
             + TRY_CAST(regexp_extract(source_file, 'green_tripdata_(\d{4})-(\d{2})\.parquet', 2) AS INTEGER) AS file_month,
           CASE WHEN lower(CAST(vendor_d AS VARCHAR)) = 'nan' THEN NULL ELSE TRY_CAST(trunc(vendor_d) AS INTEGER) END AS vendor,
           pickup, dropoff,
           CASE WHEN lower(CAST(rate_d AS VARCHAR)) = 'nan' THEN NULL ELSE TRY_CAST(trunc(rate_d) AS INTEGER) END AS rate,
           CASE WHEN lower(CAST(pu_d AS VARCHAR)) = 'nan' THEN NULL ELSE TRY_CAST(trunc(pu_d) AS INTEGER) END AS pu_loc,
           CASE WHEN lower(CAST(do_d AS VARCHAR)) = 'nan' THEN NULL ELSE TRY_CAST(trunc(do_d) AS INTEGER) END AS do_loc,
           CASE WHEN lower(CAST(pax_d AS VARCHAR)) = 'nan' THEN NULL ELSE TRY_CAST(trunc(pax_d) AS INTEGER) END AS pax,
           CASE WHEN lower(CAST(pay_d AS VARCHAR)) = 'nan' THEN NULL ELSE TRY_CAST(trunc(pay_d) AS INTEGER) END AS pay,
           CASE WHEN lower(CAST(dist_d AS VARCHAR)) = 'nan' THEN NULL ELSE dist_d END AS dist,
           CASE WHEN lower(CAST(fare_d AS VARCHAR)) = 'nan' THEN NULL ELSE fare_d END AS fare,
           CASE WHEN lower(CAST(tip_d AS VARCHAR)) = 'nan' THEN NULL ELSE tip_d END AS tip,
           CASE WHEN lower(CAST(total_d AS VARCHAR)) = 'nan' THEN NULL ELSE total_d END AS total,
           COALESCE(CAST(round_even((epoch_us(dropoff) - epoch_us(pickup)) / 60000000.0, 0) AS INTEGER), 0) AS duration
    FROM raw
),
classified AS (
    SELECT *,
           COALESCE(year(pickup) * 100 + month(pickup) = file_month, false) AS in_month,
           COALESCE(dist > 0 AND fare > 0 AND duration > 0 AND duration < 1440, false) AS valid
    FROM typed
),
