-- uses: raw, facts
SELECT CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(100 * SUM(CAST(trip_duration_minutes AS HUGEINT))) * ((2 * abs(100 * SUM(CAST(trip_duration_minutes AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_duration_min, CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(trip_distance_miles * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(trip_distance_miles * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_distance_miles,
       CASE WHEN (SUM(CAST(trip_duration_minutes AS HUGEINT))) = 0 THEN NULL ELSE CAST(sign(60 * SUM(CAST(round_even(trip_distance_miles * 100, 0) AS HUGEINT))) * ((2 * abs(60 * SUM(CAST(round_even(trip_distance_miles * 100, 0) AS HUGEINT))) + (SUM(CAST(trip_duration_minutes AS HUGEINT)))) // (2 * (SUM(CAST(trip_duration_minutes AS HUGEINT))))) AS DOUBLE) / 100 END AS avg_speed_kmh
FROM facts
