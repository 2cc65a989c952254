-- uses: raw, facts
SELECT COUNT(*) AS total_records, MIN(pickup_date_key) AS min_date, MAX(pickup_date_key) AS max_date FROM facts
