WITH pf AS (SELECT file, string_split(value, chr(1)) AS f FROM play_lines),
play AS (SELECT file, f[1] AS mac, TRY_CAST(f[7] AS INTEGER) AS mediaId, f[8] AS mediaName, TRY_CAST(f[13] AS BIGINT) AS showTimeLength, f[14] AS endPlayTime,
                f[15] AS startPlayTime, TRY_CAST(f[16] AS BIGINT) AS playTimeLength, f[19] AS month
         FROM pf WHERE len(f) >= 19
           AND regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[11], '-?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[13], '-?[0-9]+') AND TRY_CAST(f[13] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[16], '-?[0-9]+') AND TRY_CAST(f[16] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[17], '-?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[18], '-?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL)
SELECT mediaId, mediaName, count(*)::BIGINT AS plays, count(*) FILTER (playTimeLength >= showTimeLength)::BIGINT AS completed,
       count(*) FILTER (playTimeLength >= showTimeLength) / count(*) AS completion_rate
FROM play WHERE showTimeLength > 0 GROUP BY mediaId, mediaName
