WITH lf AS (SELECT string_split(value, chr(1)) AS f FROM launch_lines),
launch AS (SELECT f[1] AS mac, f[3] AS sp, f[4] AS region, f[6] AS date, substr(f[6], 1, 6) AS month
           FROM lf WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}')), reg AS (SELECT id, provinceId, cityId, countyId, areaCode, customerId, customerName, replace(mac, ':', '') AS mac, status FROM hotel_devices),
regtotal AS (SELECT (count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END))::BIGINT AS devices,
                    (count(DISTINCT customerId) + max(CASE WHEN customerId IS NULL THEN 1 ELSE 0 END))::BIGINT AS hotels FROM reg),
d AS (SELECT count(DISTINCT date) AS n FROM launch),
per AS (SELECT mac AS rate_mac, count(DISTINCT date)::BIGINT AS count, count(DISTINCT date) / (SELECT n FROM d) AS rate FROM launch GROUP BY mac)
SELECT r.*, p.rate_mac, p.count, p.rate FROM reg r LEFT JOIN per p ON r.mac = p.rate_mac
