SELECT * FROM (VALUES
    ('vendor', 1, 'Creative Mobile Technologies, LLC', 'CMT - Creative Mobile Technologies', CAST(NULL AS BOOLEAN), true),
    ('vendor', 2, 'VeriFone Inc.', 'VeriFone taxi technology provider', NULL, true),
    ('rate_code', 1, 'Standard rate', 'Standard metered rate', NULL, true),
    ('rate_code', 2, 'JFK', 'JFK Airport flat fare', NULL, true),
    ('rate_code', 3, 'Newark', 'Newark Airport flat fare', NULL, true),
    ('rate_code', 4, 'Nassau or Westchester', 'Nassau or Westchester County rate', NULL, true),
    ('rate_code', 5, 'Negotiated fare', 'Negotiated fare', NULL, true),
    ('rate_code', 6, 'Group ride', 'Group ride', NULL, true),
    ('rate_code', 99, 'Unknown', 'Unknown or missing rate code', NULL, false),
    ('payment_type', 1, 'Credit card', 'Credit card payment', true, true),
    ('payment_type', 2, 'Cash', 'Cash payment', false, true),
    ('payment_type', 3, 'No charge', 'No charge trip', false, true),
    ('payment_type', 4, 'Dispute', 'Disputed trip', false, true),
    ('payment_type', 5, 'Unknown', 'Unknown payment type', false, false),
    ('payment_type', 6, 'Voided trip', 'Voided trip', false, false)
) s(dimension, id, name, description, is_electronic, is_active)
