SELECT year(d) * 10000 + month(d) * 100 + day(d) AS date_key, d AS full_date, year(d) AS year, quarter(d) AS quarter,
       month(d) AS month, day(d) AS day, isodow(d) - 1 AS day_of_week, strftime(d, '%A') AS day_name,
       strftime(d, '%B') AS month_name, isodow(d) >= 6 AS is_weekend, false AS is_holiday,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
            WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       weekofyear(d) AS week_of_year, year(d) * 100 + month(d) AS month_key
FROM (SELECT CAST(t.d AS DATE) AS d FROM range(DATE '2018-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)) days
ORDER BY date_key
