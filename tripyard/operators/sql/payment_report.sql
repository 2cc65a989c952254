-- uses: raw, facts, dims
SELECT p.payment_name, p.is_electronic, COUNT(*) AS trips, CAST(SUM(f.fare_amount) AS DOUBLE) AS total_revenue,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_fare
FROM facts f JOIN dim_payment_type p ON f.payment_type_key = p.payment_type_key
GROUP BY p.payment_name, p.is_electronic ORDER BY total_revenue DESC
