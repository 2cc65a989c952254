-- uses: raw, facts
SELECT '2024-03' AS year_month, 'loaded' AS status,
       (SELECT COUNT(*) FROM classified WHERE source_file = 'green_tripdata_2024-03.parquet') AS raw_rows,
       (SELECT COUNT(*) FROM facts WHERE pickup_month = 202403) AS facts_written,
       (SELECT COUNT(*) FROM facts WHERE pickup_month = 202403) AS fact_total,
       (SELECT COUNT(*) FROM (SELECT pickup_location_key AS id FROM facts WHERE pickup_month = 202403
                              UNION SELECT dropoff_location_key FROM facts WHERE pickup_month = 202403) u
        WHERE id > 0 AND id NOT IN (264, 265) AND id NOT IN (SELECT LocationID FROM taxi_zones)) AS new_locations
