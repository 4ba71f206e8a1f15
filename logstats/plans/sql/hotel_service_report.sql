WITH pf AS (SELECT file, value, string_split(value, chr(1)) AS f FROM play_lines),
play AS (SELECT value, f[1] AS mac, TRY_CAST(f[7] AS INTEGER) AS mediaId, f[5] AS region, f[14] AS endPlayTime,
                f[15] AS startPlayTime, TRY_CAST(f[16] AS BIGINT) AS playTimeLength, f[19] AS month
         FROM pf WHERE len(f) >= 19
           AND regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[11], '-?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[13], '-?[0-9]+') AND TRY_CAST(f[13] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[16], '-?[0-9]+') AND TRY_CAST(f[16] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[17], '-?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[18], '-?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL),
viewed AS (SELECT mac, strftime(TRY_CAST(startPlayTime AS TIMESTAMP), '%Y%m') AS month, playTimeLength AS seconds FROM play
           WHERE regexp_full_match(startPlayTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(startPlayTime AS TIMESTAMP) IS NOT NULL),
launch AS (SELECT f[1] AS mac, f[6][:6] AS month FROM (SELECT string_split(value, chr(1)) AS f FROM launch_lines)
                WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}')),
boxes AS (SELECT DISTINCT customerId, replace(mac, ':', '') AS mac FROM hotel_devices WHERE mac IS NOT NULL),
months AS (SELECT month FROM launch UNION SELECT month FROM viewed),
hotels AS (SELECT customerId, count(DISTINCT replace(mac, ':', ''))::BIGINT AS boxes FROM hotel_devices GROUP BY 1),
powered AS (SELECT customerId, month, count(DISTINCT mac) AS n FROM boxes JOIN launch USING (mac) GROUP BY 1, 2),
watched AS (SELECT customerId, month, count(DISTINCT mac) AS n, count(*) AS plays, sum(seconds) AS seconds FROM boxes JOIN viewed USING (mac) GROUP BY 1, 2)
SELECT month, customerId, boxes, coalesce(p.n, 0)::BIGINT AS powered_boxes, coalesce(w.n, 0)::BIGINT AS viewing_boxes,
       coalesce(w.plays, 0)::BIGINT AS plays, coalesce(w.seconds, 0)::BIGINT AS watch_seconds
FROM hotels CROSS JOIN months LEFT JOIN powered p USING (customerId, month) LEFT JOIN watched w USING (customerId, month)
