days AS (
    SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2018-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
),
dim_date AS (
    SELECT year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS date_key, full_date,
           year(full_date) AS year, month(full_date) AS month, strftime(full_date, '%A') AS day_name,
           strftime(full_date, '%B') AS month_name, isodow(full_date) >= 6 AS is_weekend,
           CASE WHEN month(full_date) IN (12, 1, 2) THEN 'Winter' WHEN month(full_date) IN (3, 4, 5) THEN 'Spring'
                WHEN month(full_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
    FROM days
),
dim_location AS (
    SELECT LocationID AS location_key, LocationID AS location_id, Zone AS zone_name, Borough AS borough,
           service_zone IN ('Airports', 'EWR') AS is_airport
    FROM taxi_zones
    UNION ALL
    SELECT id, id, 'Zone ' || CAST(id AS VARCHAR), 'Unknown', false
    FROM (SELECT pickup_location_key AS id FROM facts UNION SELECT dropoff_location_key FROM facts) u
    WHERE id > 0 AND id NOT IN (264, 265) AND id NOT IN (SELECT LocationID FROM taxi_zones)
),
dim_vendor AS (
    SELECT * FROM (VALUES (1, 1, 'Creative Mobile Technologies'), (2, 2, 'VeriFone Inc.'), (-1, -1, 'Unknown'))
        v(vendor_key, vendor_id, vendor_name)
),
dim_payment_type AS (
    SELECT * FROM (VALUES (1, 'Credit card', true), (2, 'Cash', false), (3, 'No charge', false), (4, 'Dispute', false),
                          (5, 'Unknown', false), (6, 'Voided trip', false), (-1, 'Unknown', false))
        p(payment_type_key, payment_name, is_electronic)
),
dim_rate_code AS (
    SELECT * FROM (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
                          (5, 'Negotiated fare'), (6, 'Group ride'), (-1, 'Unknown'))
        r(rate_code_key, rate_code_desc)
),
dim_time AS (
    SELECT h * 100 + m AS time_key, h AS hour,
           CASE WHEN h >= 5 AND h < 12 THEN 'Morning' WHEN h >= 12 AND h < 17 THEN 'Afternoon'
                WHEN h >= 17 AND h < 21 THEN 'Evening' ELSE 'Night' END AS time_of_day,
           h >= 9 AND h < 17 AS is_business_hours,
           (h >= 7 AND h < 9) OR (h >= 17 AND h < 19) AS is_rush_hour
    FROM range(24) a(h), (VALUES (0), (15), (30), (45)) b(m)
),
