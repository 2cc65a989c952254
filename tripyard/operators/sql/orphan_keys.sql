-- uses: raw, facts, dims
SELECT 'Missing Vendor' AS issue_type, COUNT(*) FILTER (WHERE vendor_key NOT IN (SELECT vendor_key FROM dim_vendor)) AS issue_count FROM facts
UNION ALL SELECT 'Missing Pickup Location', COUNT(*) FILTER (WHERE pickup_location_key NOT IN (SELECT location_key FROM dim_location)) FROM facts
UNION ALL SELECT 'Missing Dropoff Location', COUNT(*) FILTER (WHERE dropoff_location_key NOT IN (SELECT location_key FROM dim_location)) FROM facts
UNION ALL SELECT 'Missing Payment Type', COUNT(*) FILTER (WHERE payment_type_key NOT IN (SELECT payment_type_key FROM dim_payment_type)) FROM facts
