SELECT * FROM (VALUES (1, 'Street-hail', 'Street-hail trip', true), (2, 'Dispatch', 'Dispatch trip', true),
                      (99, 'Unknown', 'Unknown trip type', false)) t(trip_type_id, trip_type_name, description, is_active)
