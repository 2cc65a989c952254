-- uses: raw, facts
SELECT request_id, year_month, "trigger",
       CASE WHEN NOT has_file THEN 'missing' WHEN loads THEN 'loaded' ELSE 'skipped_duplicate' END AS status,
       CASE WHEN has_file AND loads THEN n ELSE 0 END AS facts_written
FROM (
    SELECT r.*, d.file_month IS NOT NULL AS has_file, COALESCE(c.n, 0) AS n,
           COALESCE(c.n, 0) = 0 OR r.overwrite
             OR ROW_NUMBER() OVER (PARTITION BY r.year_month ORDER BY r.requested_at, r.request_id) = 1 AS loads
    FROM load_requests r
    LEFT JOIN (SELECT DISTINCT file_month FROM classified WHERE file_month IS NOT NULL) d
           ON d.file_month = TRY_CAST(replace(r.year_month, '-', '') AS INTEGER)
    LEFT JOIN (SELECT pickup_month, COUNT(*) AS n FROM facts GROUP BY pickup_month) c
           ON c.pickup_month = TRY_CAST(replace(r.year_month, '-', '') AS INTEGER)
) x
ORDER BY request_id
