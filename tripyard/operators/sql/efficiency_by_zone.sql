-- uses: raw, facts, dims
SELECT l.zone_name, CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(100 * SUM(CAST(f.trip_duration_minutes AS HUGEINT))) * ((2 * abs(100 * SUM(CAST(f.trip_duration_minutes AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_duration, CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(f.trip_distance_miles * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(f.trip_distance_miles * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_distance,
       CASE WHEN (SUM(CAST(f.trip_duration_minutes AS HUGEINT))) = 0 THEN NULL ELSE CAST(sign(60 * SUM(CAST(round_even(f.trip_distance_miles * 100, 0) AS HUGEINT))) * ((2 * abs(60 * SUM(CAST(round_even(f.trip_distance_miles * 100, 0) AS HUGEINT))) + (SUM(CAST(f.trip_duration_minutes AS HUGEINT)))) // (2 * (SUM(CAST(f.trip_duration_minutes AS HUGEINT))))) AS DOUBLE) / 100 END AS avg_speed
FROM facts f JOIN dim_location l ON f.pickup_location_key = l.location_key
GROUP BY l.zone_name ORDER BY avg_speed DESC NULLS LAST, l.zone_name LIMIT 10
