-- uses: raw, facts, dims
SELECT d.day_name, f.pickup_time_key // 100 AS hour, COUNT(*) AS trip_count
FROM facts f JOIN dim_date d ON f.pickup_date_key = d.date_key
GROUP BY 1, 2 ORDER BY isodow(MIN(d.full_date)), hour
