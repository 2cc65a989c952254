-- uses: raw, facts
SELECT 0 AS staging_dropped, COUNT(*) AS fact_rows_before, MIN(pickup_date_key) AS min_date_key_before,
       MAX(pickup_date_key) AS max_date_key_before, 0 AS fact_rows_after
FROM facts
