WITH lf AS (SELECT string_split(value, chr(1)) AS f FROM launch_lines),
launch AS (SELECT f[1] AS mac, f[3] AS sp, f[4] AS region, f[6] AS date, substr(f[6], 1, 6) AS month
           FROM lf WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}')), days AS (SELECT DISTINCT mac, date, month FROM launch),
rates AS (SELECT p.mac, p.month, p.n AS powerOnDayNum, o.d AS observedDays,
                 round((p.n / o.d)::VARCHAR::DECIMAL(38,25), 3)::DOUBLE AS powerOnRate
          FROM (SELECT mac, month, count(*) AS n FROM days GROUP BY mac, month) p
          JOIN (SELECT month, count(DISTINCT date) AS d FROM days GROUP BY month) o USING (month)), reg AS (SELECT id, provinceId, cityId, countyId, areaCode, customerId, customerName, replace(mac, ':', '') AS mac, status FROM hotel_devices),
regtotal AS (SELECT (count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END))::BIGINT AS devices,
                    (count(DISTINCT customerId) + max(CASE WHEN customerId IS NULL THEN 1 ELSE 0 END))::BIGINT AS hotels FROM reg), months AS (SELECT DISTINCT month FROM launch),
sizes AS (SELECT customerId, count(*) AS macNum FROM hotel_devices GROUP BY customerId),
sums AS (SELECT r.customerId, x.month, sum(x.powerOnDayNum) AS dayNum FROM reg r JOIN rates x ON r.mac = x.mac GROUP BY 1, 2),
hotel AS (SELECT m.month, s.customerId, s.macNum::BIGINT AS macNum, coalesce(u.dayNum, 0)::BIGINT AS dayNum,
                 round((coalesce(u.dayNum, 0)::DOUBLE / s.macNum / 30)::VARCHAR::DECIMAL(38,25), 2)::DOUBLE AS hotelMonthRate
          FROM sizes s CROSS JOIN months m LEFT JOIN sums u ON u.customerId = s.customerId AND u.month = m.month)
SELECT month, customerId, dayNum, row_number() OVER (PARTITION BY month ORDER BY dayNum DESC, customerId ASC)::INTEGER AS rank FROM hotel
