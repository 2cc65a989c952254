SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone,
       service_zone = 'Airports' AS is_airport, service_zone = 'Boro Zone' AS is_boro_zone,
       service_zone = 'Yellow Zone' AS is_yellow_zone, CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
FROM taxi_zones
