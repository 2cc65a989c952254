-- uses: raw, facts
SELECT passenger_count, COUNT(*) AS trip_count, CASE WHEN ((SELECT COUNT(*) FROM facts)) = 0 THEN NULL ELSE CAST(sign(10000 * COUNT(*)) * ((2 * abs(10000 * COUNT(*)) + ((SELECT COUNT(*) FROM facts))) // (2 * ((SELECT COUNT(*) FROM facts)))) AS DOUBLE) / 100 END AS pct_total,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(fare_amount * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(fare_amount * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_revenue
FROM facts GROUP BY passenger_count ORDER BY passenger_count
