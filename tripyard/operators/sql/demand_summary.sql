-- uses: raw, facts
SELECT COUNT(*) AS total_trips, SUM(passenger_count) AS total_passengers,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(100 * SUM(CAST(passenger_count AS HUGEINT))) * ((2 * abs(100 * SUM(CAST(passenger_count AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_passengers_per_trip
FROM facts
