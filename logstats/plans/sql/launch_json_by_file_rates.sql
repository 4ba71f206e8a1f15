WITH j AS (SELECT DISTINCT json_extract_string(value, '$.mac') AS mac, substr(regexp_extract(file, '[^/]*$'), 1, 8) AS date
FROM launch_json WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.mac') = 'VARCHAR')
SELECT mac, count(*)::BIGINT AS count, count(*) / (SELECT count(DISTINCT date) FROM j) AS rate FROM j GROUP BY mac
