WITH pf AS (SELECT ts, string_split(value, chr(1)) AS f FROM topic_messages WHERE topic = 'plays'),
play AS (SELECT ts, f[1] AS mac, TRY_CAST(f[7] AS INTEGER) AS mediaId, f[8] AS mediaName, f[14] AS endPlayTime,
                f[15] AS startPlayTime, TRY_CAST(f[16] AS BIGINT) AS playTimeLength, f[19] AS month
         FROM pf WHERE len(f) >= 19
           AND regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[11], '-?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[13], '-?[0-9]+') AND TRY_CAST(f[13] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[16], '-?[0-9]+') AND TRY_CAST(f[16] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[17], '-?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[18], '-?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL),
listed AS (SELECT DISTINCT customerId, replace(mac, ':', '') AS mac FROM hotel_devices WHERE mac IS NOT NULL)
SELECT time_bucket(INTERVAL 10 MINUTE, ts, TIMESTAMP '1970-01-01') AS window_start, customerId, count(*)::BIGINT AS plays, count(DISTINCT play.mac)::BIGINT AS boxes
FROM play LEFT JOIN listed USING (mac) GROUP BY 1, 2
