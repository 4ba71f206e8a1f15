WITH lf AS (SELECT string_split(value, chr(1)) AS f FROM launch_lines),
launch AS (SELECT f[1] AS mac, f[3] AS sp, f[4] AS region, f[6] AS date, substr(f[6], 1, 6) AS month
           FROM lf WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}')), days AS (SELECT DISTINCT mac, date, month FROM launch),
rates AS (SELECT p.mac, p.month, p.n AS powerOnDayNum, o.d AS observedDays,
                 round((p.n / o.d)::VARCHAR::DECIMAL(38,25), 3)::DOUBLE AS powerOnRate
          FROM (SELECT mac, month, count(*) AS n FROM days GROUP BY mac, month) p
          JOIN (SELECT month, count(DISTINCT date) AS d FROM days GROUP BY month) o USING (month)), reg AS (SELECT id, provinceId, cityId, countyId, areaCode, customerId, customerName, replace(mac, ':', '') AS mac, status FROM hotel_devices),
regtotal AS (SELECT (count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END))::BIGINT AS devices,
                    (count(DISTINCT customerId) + max(CASE WHEN customerId IS NULL THEN 1 ELSE 0 END))::BIGINT AS hotels FROM reg), dbands AS (SELECT month, (SELECT devices FROM regtotal) AS total,
                 ((SELECT devices FROM regtotal) - count_if(powerOnRate > 0))::BIGINT AS zero,
                 count_if(powerOnRate > 0 AND powerOnRate < 0.3)::BIGINT AS three,
                 count_if(powerOnRate >= 0.3 AND powerOnRate < 0.6)::BIGINT AS six,
                 count_if(powerOnRate >= 0.6)::BIGINT AS one FROM rates GROUP BY month)
SELECT b.month, o.ordinal, o.band, o.cnt AS count,
       CASE WHEN b.total = 0 THEN NULL ELSE o.cnt::DOUBLE / b.total * 100 END AS percentage
FROM dbands b, LATERAL (VALUES (0, 'total', b.total), (1, 'zero', b.zero), (2, 'three', b.three), (3, 'six', b.six), (4, 'one', b.one)) AS o(ordinal, band, cnt)
