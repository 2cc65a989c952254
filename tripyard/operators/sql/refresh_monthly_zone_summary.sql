-- uses: raw, facts
SELECT pickup_month, pickup_location_key, COUNT(*) AS trips, SUM(fare_amount) AS revenue, SUM(passenger_count) AS passengers
FROM facts
WHERE pickup_month IN (SELECT TRY_CAST(replace(year_month, '-', '') AS INTEGER) FROM load_requests)
GROUP BY pickup_month, pickup_location_key
ORDER BY pickup_month, pickup_location_key
