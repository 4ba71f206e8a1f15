WITH lf AS (SELECT string_split(value, chr(1)) AS f FROM launch_lines),
launch AS (SELECT f[1] AS mac, f[3] AS sp, f[4] AS region, f[6] AS date, substr(f[6], 1, 6) AS month
           FROM lf WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}')), days AS (SELECT DISTINCT mac, date, month FROM launch)
SELECT mac, count(*)::BIGINT AS powerOnDayNum,
       round((count(*) / (SELECT count(DISTINCT date) FROM days))::VARCHAR::DECIMAL(38,25), 3)::DOUBLE AS powerOnRate, month
FROM days GROUP BY mac, month
