-- uses: raw, facts, dims
SELECT r.rate_code_desc, COUNT(*) AS trips, CAST(SUM(f.fare_amount) AS DOUBLE) AS total_revenue,
       CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT))) * ((2 * abs(SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT))) + (COUNT(*))) // (2 * (COUNT(*)))) AS DOUBLE) / 100 END AS avg_fare
FROM facts f JOIN dim_rate_code r ON f.rate_code_key = r.rate_code_key
GROUP BY r.rate_code_desc ORDER BY total_revenue DESC
