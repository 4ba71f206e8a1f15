WITH lf AS (SELECT string_split(value, chr(1)) AS f FROM launch_lines),
launch AS (SELECT f[1] AS mac, f[3] AS sp, f[4] AS region, f[6] AS date, substr(f[6], 1, 6) AS month
           FROM lf WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}')), d AS (SELECT count(DISTINCT date) AS n FROM launch)
SELECT mac, count(DISTINCT date)::BIGINT AS count, count(DISTINCT date) / (SELECT n FROM d) AS rate FROM launch GROUP BY mac ORDER BY count DESC, mac ASC
