-- uses: raw, facts
SELECT LocationID AS location_key, LocationID AS location_id, Zone AS zone_name,
       CASE Borough WHEN 'Brooklyn' THEN 'Kings' WHEN 'Manhattan' THEN 'New York' WHEN 'Staten Island' THEN 'Richmond'
                    WHEN 'EWR' THEN 'Essex' ELSE Borough END AS borough, service_zone,
       service_zone IN ('Airports', 'EWR') AS is_airport, false AS is_downtown, false AS is_tourist_area,
       service_zone = 'Boro Zone' AS is_boro_zone, service_zone = 'Yellow Zone' AS is_yellow_zone
FROM taxi_zones
UNION ALL
SELECT id, id, 'Zone ' || CAST(id AS VARCHAR), 'Unknown', CAST(NULL AS VARCHAR), false, false, false, false, false
FROM (SELECT pickup_location_key AS id FROM facts UNION SELECT dropoff_location_key FROM facts) u
WHERE id > 0 AND id NOT IN (264, 265) AND id NOT IN (SELECT LocationID FROM taxi_zones)
