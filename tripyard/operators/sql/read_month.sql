-- uses: conformed
SELECT * FROM conformed WHERE source_file = 'green_tripdata_2024-03.parquet'
