SELECT id, customerId, mac FROM hotel_devices
WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS DECIMAL(38,0)) BETWEEN 0 AND 4611686018427387904
