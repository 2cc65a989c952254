-- uses: raw, facts, dims
SELECT CASE l.borough WHEN 'Brooklyn' THEN 'Kings' WHEN 'Manhattan' THEN 'New York' WHEN 'Staten Island' THEN 'Richmond'
                      WHEN 'EWR' THEN 'Essex' ELSE l.borough END AS borough,
       COUNT(*) AS total_trips, SUM(f.total_amount) AS total_revenue, AVG(f.trip_distance_miles) AS avg_distance
FROM facts f JOIN dim_location l ON f.pickup_location_key = l.location_key
GROUP BY 1 ORDER BY total_trips DESC
