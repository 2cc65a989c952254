WITH all_rows AS (
    SELECT source_file, COUNT(*) AS raw_rows FROM green_trips GROUP BY source_file
    UNION ALL
    SELECT source_file, COUNT(*) FROM green_trips_legacy GROUP BY source_file
),
distinct_rows AS (
    SELECT source_file, COUNT(*) AS n FROM (SELECT DISTINCT * FROM green_trips) d GROUP BY source_file
    UNION ALL
    SELECT source_file, COUNT(*) FROM (SELECT DISTINCT * FROM green_trips_legacy) d GROUP BY source_file
)
SELECT a.source_file, a.raw_rows, a.raw_rows - d.n AS repeated_rows
FROM all_rows a JOIN distinct_rows d USING (source_file)
ORDER BY a.source_file
