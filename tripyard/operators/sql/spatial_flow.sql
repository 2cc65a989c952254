-- uses: raw, facts, dims
SELECT p.zone_name AS pickup_zone, d.zone_name AS dropoff_zone, COUNT(*) AS trip_count,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(100 * SUM(CAST(f.trip_duration_minutes AS HUGEINT))) * ((2 * abs(100 * SUM(CAST(f.trip_duration_minutes AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_duration, CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(f.trip_distance_miles * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(f.trip_distance_miles * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_distance,
       CAST(SUM(f.fare_amount) AS DOUBLE) AS total_revenue
FROM facts f
JOIN dim_location p ON f.pickup_location_key = p.location_key
JOIN dim_location d ON f.dropoff_location_key = d.location_key
GROUP BY 1, 2 ORDER BY trip_count DESC, 1, 2 LIMIT 10
