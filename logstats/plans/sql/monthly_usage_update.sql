WITH lf AS (SELECT string_split(value, chr(1)) AS f FROM launch_lines),
launch AS (SELECT f[1] AS mac, f[3] AS sp, f[4] AS region, f[6] AS date, substr(f[6], 1, 6) AS month
           FROM lf WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}')), days AS (SELECT DISTINCT mac, date, month FROM launch),
rates AS (SELECT p.mac, p.month, p.n AS powerOnDayNum, o.d AS observedDays,
                 round((p.n / o.d)::VARCHAR::DECIMAL(38,25), 3)::DOUBLE AS powerOnRate
          FROM (SELECT mac, month, count(*) AS n FROM days GROUP BY mac, month) p
          JOIN (SELECT month, count(DISTINCT date) AS d FROM days GROUP BY month) o USING (month)),
boxes AS (SELECT DISTINCT replace(mac, ':', '') AS mac FROM hotel_devices WHERE mac IS NOT NULL),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM rates)),
changes AS (SELECT m.month, old.powerOnRate AS a, new.powerOnRate AS b FROM boxes CROSS JOIN months m
            LEFT JOIN rates old ON old.mac = boxes.mac AND old.month = m.before
            LEFT JOIN rates new ON new.mac = boxes.mac AND new.month = m.month WHERE m.before IS NOT NULL)
SELECT month, CASE WHEN a IS NULL THEN 'zero' WHEN a < 0.3 THEN 'three' WHEN a < 0.6 THEN 'six' ELSE 'one' END AS from_band,
       CASE WHEN b IS NULL THEN 'zero' WHEN b < 0.3 THEN 'three' WHEN b < 0.6 THEN 'six' ELSE 'one' END AS to_band, count(*)::BIGINT AS boxes
FROM changes GROUP BY ALL
