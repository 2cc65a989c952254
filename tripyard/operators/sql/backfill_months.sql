-- uses: raw, facts
SELECT strftime(t.m, '%Y-%m') AS year_month,
       CASE WHEN d.file_month IS NULL THEN 'missing' ELSE 'loaded' END AS status,
       COALESCE(f.n, 0) AS facts_written
FROM range(TIMESTAMP '2018-12-01', TIMESTAMP '2025-02-01', INTERVAL 1 MONTH) t(m)
LEFT JOIN (SELECT DISTINCT file_month FROM classified WHERE file_month IS NOT NULL) d
       ON d.file_month = year(t.m) * 100 + month(t.m)
LEFT JOIN (SELECT pickup_month, COUNT(*) AS n FROM facts GROUP BY pickup_month) f
       ON f.pickup_month = year(t.m) * 100 + month(t.m)
ORDER BY year_month
