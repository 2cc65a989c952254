SELECT h * 100 + m AS time_key, h AS hour, m AS minute,
       CASE WHEN h >= 5 AND h < 12 THEN 'Morning' WHEN h >= 12 AND h < 17 THEN 'Afternoon'
            WHEN h >= 17 AND h < 21 THEN 'Evening' ELSE 'Night' END AS time_of_day,
       h >= 9 AND h < 17 AS is_business_hours,
       (h >= 7 AND h < 9) OR (h >= 17 AND h < 19) AS is_rush_hour,
       CASE WHEN h IN (0, 12) THEN 12 WHEN h > 12 THEN h - 12 ELSE h END AS hour_12,
       CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm
FROM range(24) a(h), (VALUES (0), (15), (30), (45)) b(m)
ORDER BY time_key
