-- uses: raw, facts, dims
SELECT l.zone_name, l.borough, COUNT(*) AS trips, CAST(SUM(f.fare_amount) AS DOUBLE) AS revenue,
       CASE WHEN ((SELECT COUNT(*) FROM facts)) = 0 THEN NULL ELSE CAST(sign(10000 * COUNT(*)) * ((2 * abs(10000 * COUNT(*)) + ((SELECT COUNT(*) FROM facts))) // (2 * ((SELECT COUNT(*) FROM facts)))) AS DOUBLE) / 100 END AS pct_total
FROM facts f JOIN dim_location l ON f.pickup_location_key = l.location_key
GROUP BY l.zone_name, l.borough ORDER BY trips DESC, l.zone_name, l.borough LIMIT 10
