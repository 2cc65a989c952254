-- uses: raw, facts, dims
SELECT p.payment_name, p.is_electronic, COUNT(*) AS trips, SUM(f.tip_amount) AS tip_total, SUM(f.fare_amount) AS fare_total,
       CASE WHEN (SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT))) = 0 THEN NULL ELSE CAST(sign(10000 * SUM(CAST(round_even(f.tip_amount * 100, 0) AS HUGEINT))) * ((2 * abs(10000 * SUM(CAST(round_even(f.tip_amount * 100, 0) AS HUGEINT))) + (SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT)))) // (2 * (SUM(CAST(round_even(f.fare_amount * 100, 0) AS HUGEINT))))) AS DOUBLE) / 100 END AS tip_rate_pct
FROM facts f JOIN dim_payment_type p ON f.payment_type_key = p.payment_type_key
GROUP BY 1, 2 ORDER BY trips DESC
