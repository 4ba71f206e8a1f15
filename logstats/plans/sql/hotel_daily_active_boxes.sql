WITH lf AS (SELECT string_split(value, chr(1)) AS f FROM launch_lines),
launch AS (SELECT f[1] AS mac, f[6] AS date FROM lf WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}')),
boxes AS (SELECT DISTINCT customerId, replace(mac, ':', '') AS mac FROM hotel_devices WHERE mac IS NOT NULL),
sizes AS (SELECT customerId, count(*) AS registered_boxes FROM boxes GROUP BY customerId),
active AS (SELECT d.date, b.customerId, count(*) AS active_boxes
           FROM (SELECT DISTINCT mac, date FROM launch) d JOIN boxes b USING (mac) GROUP BY d.date, b.customerId)
SELECT a.date, a.customerId, a.active_boxes::BIGINT AS active_boxes, s.registered_boxes::BIGINT AS registered_boxes,
       a.active_boxes / s.registered_boxes AS active_share
FROM active a JOIN sizes s USING (customerId)
