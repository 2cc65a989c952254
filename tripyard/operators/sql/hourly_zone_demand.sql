-- uses: raw, facts, dims
SELECT l.zone_name, l.borough, f.pickup_time_key // 100 AS hour, COUNT(*) AS trips, SUM(f.fare_amount) AS revenue,
       AVG(f.fare_amount) AS avg_fare
FROM facts f JOIN dim_location l ON f.pickup_location_key = l.location_key
WHERE l.location_id > 0
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
