WITH launch AS (SELECT f[1] AS mac, f[6] AS date FROM (SELECT string_split(value, chr(1)) AS f FROM launch_lines)
                WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}')),
boxes AS (SELECT DISTINCT customerId, replace(mac, ':', '') AS mac FROM hotel_devices WHERE mac IS NOT NULL),
dates AS (SELECT DISTINCT date FROM launch),
powered AS (SELECT customerId, date, count(DISTINCT mac) AS n FROM boxes JOIN launch USING (mac) GROUP BY 1, 2),
daily AS (SELECT customerId, date, coalesce(n, 0)::BIGINT AS powered_boxes
          FROM (SELECT DISTINCT customerId FROM boxes) CROSS JOIN dates LEFT JOIN powered USING (customerId, date)),
usual AS (SELECT *, median(powered_boxes) OVER w AS usual_boxes, count(*) OVER w AS days FROM daily
          WINDOW w AS (PARTITION BY customerId ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT customerId, date, powered_boxes, usual_boxes FROM usual WHERE days = 14 AND usual_boxes >= 3 AND powered_boxes < 0.5 * usual_boxes
