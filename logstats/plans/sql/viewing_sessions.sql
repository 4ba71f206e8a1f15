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
timed AS (SELECT DISTINCT value, mac, mediaId, TRY_CAST(startPlayTime AS TIMESTAMP) AS s, TRY_CAST(endPlayTime AS TIMESTAMP) AS e FROM play
          WHERE regexp_full_match(startPlayTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND regexp_full_match(endPlayTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
runs AS (SELECT *, max(e) OVER (PARTITION BY mac ORDER BY s, e, value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
         FROM timed WHERE e > s AND e <= s + INTERVAL 24 HOUR),
numbered AS (SELECT *, sum(CASE WHEN s <= latest + INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY mac ORDER BY s, e, value) AS session FROM runs)
SELECT mac, min(s) AS session_start, max(e) AS session_end, count(*)::BIGINT AS plays, count(DISTINCT mediaId)::BIGINT AS titles,
       sum(greatest(0, date_diff('second', greatest(s, latest), e)))::BIGINT AS watched_seconds
FROM numbered GROUP BY mac, session
