-- uses: conformed
SELECT i.id AS location_id,
       CASE WHEN z.LocationID IS NOT NULL THEN z.LocationID
            ELSE (SELECT COALESCE(MAX(LocationID), 0) FROM taxi_zones WHERE LocationID > 0)
                 + ROW_NUMBER() OVER (PARTITION BY z.LocationID IS NULL ORDER BY i.id) END AS location_key,
       z.LocationID IS NULL AS is_new
FROM (SELECT PULocationID AS id FROM conformed WHERE PULocationID IS NOT NULL
      UNION SELECT DOLocationID FROM conformed WHERE DOLocationID IS NOT NULL) i
LEFT JOIN taxi_zones z ON z.LocationID = i.id
ORDER BY location_id
