WITH rf AS (SELECT string_split(value, '|') AS f FROM ip_ranges),
rules AS (SELECT TRY_CAST(f[3] AS BIGINT) AS s, TRY_CAST(f[4] AS BIGINT) AS e, f[7] AS province FROM rf),
af AS (SELECT string_split(value, '|') AS f FROM access_lines),
acc AS (SELECT f[2] AS ip, f[1] AS t, string_split(f[2], '.') AS o FROM af WHERE len(f) >= 2),
req AS (SELECT ip, CASE WHEN regexp_full_match(t, '[0-9]{8}.*') THEN TRY_STRPTIME(substr(t, 1, 8), '%Y%m%d')::DATE END AS day,
               CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
                     AND TRY_CAST(o[1] AS INTEGER) BETWEEN 0 AND 255 AND TRY_CAST(o[2] AS INTEGER) BETWEEN 0 AND 255
                     AND TRY_CAST(o[3] AS INTEGER) BETWEEN 0 AND 255 AND TRY_CAST(o[4] AS INTEGER) BETWEEN 0 AND 255
                    THEN TRY_CAST(o[1] AS BIGINT) * 16777216 + TRY_CAST(o[2] AS BIGINT) * 65536 + TRY_CAST(o[3] AS BIGINT) * 256 + TRY_CAST(o[4] AS BIGINT) END AS ip_number
        FROM acc),
located AS (SELECT r.ip, r.day, r.ip_number, u.province FROM req r LEFT JOIN rules u ON r.ip_number BETWEEN u.s AND u.e)
SELECT day, province, count(*)::BIGINT AS requests FROM located WHERE day IS NOT NULL GROUP BY day, province
