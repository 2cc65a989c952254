facts AS (
    SELECT
        CASE WHEN vendor IN (1, 2) THEN vendor ELSE -1 END AS vendor_key,
        CASE WHEN pu_loc > 0 THEN pu_loc ELSE -1 END AS pickup_location_key,
        CASE WHEN do_loc > 0 THEN do_loc ELSE -1 END AS dropoff_location_key,
        CASE WHEN pay BETWEEN 1 AND 6 THEN pay ELSE -1 END AS payment_type_key,
        CASE WHEN rate BETWEEN 1 AND 6 THEN rate ELSE -1 END AS rate_code_key,
        year(pickup) * 10000 + month(pickup) * 100 + day(pickup) AS pickup_date_key,
        hour(pickup) * 100 + minute(pickup) - minute(pickup) % 15 AS pickup_time_key,
        hour(dropoff) * 100 + minute(dropoff) - minute(dropoff) % 15 AS dropoff_time_key,
        COALESCE(pax, 0) AS passenger_count,
        duration AS trip_duration_minutes,
        round_even(dist * 100, 0) / 100 AS trip_distance_miles,
        CAST(round_even(fare * 100, 0) / 100 AS DECIMAL(10, 2)) AS fare_amount,
        COALESCE(CAST(round_even(tip * 100, 0) / 100 AS DECIMAL(10, 2)), 0) AS tip_amount,
        COALESCE(CAST(round_even(total * 100, 0) / 100 AS DECIMAL(10, 2)), 0) AS total_amount,
        source_file,
        file_month AS pickup_month
    FROM classified
    WHERE in_month AND valid
),
