-- uses: raw, facts, dims
SELECT v.vendor_name, COUNT(*) AS trips, CAST(SUM(f.fare_amount) AS DOUBLE) AS total_revenue,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_fare, CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS revenue_per_trip
FROM facts f JOIN dim_vendor v ON f.vendor_key = v.vendor_key
GROUP BY v.vendor_name ORDER BY total_revenue DESC
