-- uses: raw, facts
SELECT COUNT(*) AS total_trips,
       CAST(SUM(fare_amount) AS DOUBLE) AS total_revenue, SUM(passenger_count) AS total_passengers,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(100 * SUM(CAST(trip_duration_minutes AS HUGEINT))) * ((2 * abs(100 * SUM(CAST(trip_duration_minutes AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_duration,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(trip_distance_miles * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(trip_distance_miles * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_distance,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(fare_amount * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(fare_amount * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_fare_per_trip,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(fare_amount * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(fare_amount * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS revenue_per_trip
FROM facts
