-- uses: raw
SELECT source_file, COUNT(*) FILTER (WHERE NOT in_month) AS out_of_month,
       COUNT(*) FILTER (WHERE NOT in_month AND pickup IS NULL) AS null_pickup,
       COUNT(*) FILTER (WHERE NOT in_month AND pickup < ms AND pickup >= ms - INTERVAL 7 DAY) AS late_records,
       COUNT(*) FILTER (WHERE NOT in_month AND pickup >= ms + INTERVAL 1 MONTH AND pickup < ms + INTERVAL 1 MONTH + INTERVAL 7 DAY) AS early_records,
       COUNT(*) FILTER (WHERE NOT in_month AND pickup IS NOT NULL
                        AND NOT (pickup < ms AND pickup >= ms - INTERVAL 7 DAY)
                        AND NOT (pickup >= ms + INTERVAL 1 MONTH AND pickup < ms + INTERVAL 1 MONTH + INTERVAL 7 DAY)) AS far_off
FROM (SELECT *, make_timestamp(file_month // 100, file_month % 100, 1, 0, 0, 0) AS ms FROM classified) c
GROUP BY source_file ORDER BY source_file
