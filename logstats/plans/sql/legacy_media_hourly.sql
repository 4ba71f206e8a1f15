WITH pf AS (SELECT file, string_split(value, chr(1)) AS f FROM legacy_play_lines),
play AS (SELECT f[1] AS mac, TRY_CAST(f[12] AS INTEGER) AS mediaId, f[7] AS mediaName, f[16] AS startPlayTime
         FROM pf WHERE len(f) >= 19
           AND regexp_full_match(f[10], '-?[0-9]+') AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[12], '-?[0-9]+') AND TRY_CAST(f[12] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[13], '-?[0-9]+') AND TRY_CAST(f[13] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[14], '-?[0-9]+') AND TRY_CAST(f[14] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[17], '-?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[18], '-?[0-9]+') AND TRY_CAST(f[18] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[19], '-?[0-9]+') AND TRY_CAST(f[19] AS INTEGER) IS NOT NULL), top AS (SELECT mediaId FROM play GROUP BY mediaId ORDER BY count(*) DESC, mediaId ASC LIMIT 1)
SELECT mediaId, mediaName, substr(startPlayTime, 12, 2) AS hour, count(*)::BIGINT AS count
FROM play WHERE mediaId = (SELECT mediaId FROM top) GROUP BY 1, 2, 3 ORDER BY hour DESC, mediaName ASC
