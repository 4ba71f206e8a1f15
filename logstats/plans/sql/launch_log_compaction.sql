WITH lf AS (SELECT string_split(value, chr(1)) AS f FROM launch_lines)
SELECT f[1] AS mac, f[2] AS version, f[3] AS sp, f[4] AS region, f[5] AS area, f[6] AS date, substr(f[6], 1, 6) AS month
FROM lf WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}')
