SELECT * FROM (VALUES (1, 1, 'Credit card', true), (2, 2, 'Cash', false), (3, 3, 'No charge', false),
                      (4, 4, 'Dispute', false), (5, 5, 'Unknown', false), (6, 6, 'Voided trip', false),
                      (-1, -1, 'Unknown', false)) p(payment_type_key, payment_type_id, payment_name, is_electronic)
