WITH lf AS (SELECT string_split(value, chr(1)) AS f FROM launch_lines),
launch AS (SELECT f[1] AS mac, f[3] AS sp, f[4] AS region, f[6] AS date, substr(f[6], 1, 6) AS month
           FROM lf WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}')), days AS (SELECT DISTINCT mac, date, month FROM launch),
rates AS (SELECT p.mac, p.month, p.n AS powerOnDayNum, o.d AS observedDays,
                 round((p.n / o.d)::VARCHAR::DECIMAL(38,25), 3)::DOUBLE AS powerOnRate
          FROM (SELECT mac, month, count(*) AS n FROM days GROUP BY mac, month) p
          JOIN (SELECT month, count(DISTINCT date) AS d FROM days GROUP BY month) o USING (month))
SELECT mac, month, powerOnDayNum::BIGINT AS powerOnDayNum, observedDays::BIGINT AS observedDays, powerOnRate FROM rates
