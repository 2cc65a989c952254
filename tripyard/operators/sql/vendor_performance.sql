-- uses: raw, facts, dims
SELECT v.vendor_name, COUNT(*) AS total_trips, CAST(SUM(f.fare_amount) AS DOUBLE) AS total_revenue,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(100 * SUM(CAST(f.trip_duration_minutes AS HUGEINT))) * ((2 * abs(100 * SUM(CAST(f.trip_duration_minutes AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_duration, CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(f.trip_distance_miles * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(f.trip_distance_miles * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_distance,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS revenue_per_trip, SUM(f.passenger_count) AS total_passengers,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(100 * SUM(CAST(f.passenger_count AS HUGEINT))) * ((2 * abs(100 * SUM(CAST(f.passenger_count AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_passengers
FROM facts f JOIN dim_vendor v ON f.vendor_key = v.vendor_key
GROUP BY v.vendor_name ORDER BY total_revenue DESC
