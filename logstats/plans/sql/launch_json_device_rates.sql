SELECT DISTINCT json_extract_string(value, '$.mac') AS mac, 1::BIGINT AS count, 1.0::DOUBLE AS rate
FROM launch_json WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.mac') = 'VARCHAR'
