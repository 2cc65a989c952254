SELECT * FROM (VALUES (1, 1, 'Creative Mobile Technologies', true), (2, 2, 'VeriFone Inc.', true),
                      (-1, -1, 'Unknown', false)) v(vendor_key, vendor_id, vendor_name, is_active)
