WITH lf AS (SELECT string_split(value, chr(1)) AS f FROM launch_lines),
launch AS (SELECT f[1] AS mac, f[3] AS sp, f[4] AS region, f[6] AS date, substr(f[6], 1, 6) AS month
           FROM lf WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}')), reg AS (SELECT id, provinceId, cityId, countyId, areaCode, customerId, customerName, replace(mac, ':', '') AS mac, status FROM hotel_devices),
regtotal AS (SELECT (count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END))::BIGINT AS devices,
                    (count(DISTINCT customerId) + max(CASE WHEN customerId IS NULL THEN 1 ELSE 0 END))::BIGINT AS hotels FROM reg), days AS (SELECT DISTINCT mac, date, month FROM launch),
rates AS (SELECT month, round((count(*) / (SELECT count(DISTINCT date) FROM days))::VARCHAR::DECIMAL(38,25), 3)::DOUBLE AS r FROM days GROUP BY mac, month),
b AS (SELECT min(month) AS period, (SELECT devices FROM regtotal) AS total, count(DISTINCT month)::BIGINT AS monthnum,
             ((SELECT devices FROM regtotal) - count_if(r > 0))::BIGINT AS zero, count_if(r > 0 AND r < 0.3)::BIGINT AS b03,
             count_if(r >= 0.3 AND r < 0.6)::BIGINT AS b36, count_if(r >= 0.6)::BIGINT AS b61 FROM rates)
SELECT period, total, monthnum, zero, b03, b36, b61,
       '{"total":' || total || ',"monthnum":' || monthnum || ',"0":' || zero || ',"0-3":' || b03 || ',"3-6":' || b36 || ',"6-1":' || b61 || '}' AS summary FROM b
