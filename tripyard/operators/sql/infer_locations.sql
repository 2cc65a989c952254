-- uses: raw, facts
SELECT id AS location_key, id AS location_id, 'Zone ' || CAST(id AS VARCHAR) AS zone_name, 'Unknown' AS borough,
       CAST(NULL AS VARCHAR) AS service_zone, false AS is_airport, false AS is_downtown, false AS is_tourist_area,
       false AS is_boro_zone, false AS is_yellow_zone
FROM (SELECT pickup_location_key AS id FROM facts UNION SELECT dropoff_location_key FROM facts) u
WHERE id > 0 AND id NOT IN (264, 265) AND id NOT IN (SELECT LocationID FROM taxi_zones)
ORDER BY id
