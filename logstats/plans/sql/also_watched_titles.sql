WITH pf AS (SELECT file, string_split(value, chr(1)) AS f FROM play_lines),
play AS (SELECT file, f[1] AS mac, TRY_CAST(f[7] AS INTEGER) AS mediaId, f[8] AS mediaName, f[14] AS endPlayTime,
                f[15] AS startPlayTime, TRY_CAST(f[16] AS BIGINT) AS playTimeLength, f[19] AS month
         FROM pf WHERE len(f) >= 19
           AND regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[11], '-?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[13], '-?[0-9]+') AND TRY_CAST(f[13] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[16], '-?[0-9]+') AND TRY_CAST(f[16] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[17], '-?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[18], '-?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL),
seen AS (SELECT DISTINCT mac, substr(startPlayTime, 1, 10) AS day, mediaId FROM play),
viewers AS (SELECT mediaId, count(*) AS n FROM seen GROUP BY 1),
pairs AS (SELECT a.mediaId AS a, b.mediaId AS b, count(*) AS together
          FROM seen a JOIN seen b ON a.mac = b.mac AND a.day = b.day AND a.mediaId <> b.mediaId GROUP BY 1, 2),
rated AS (SELECT a, b, together, together / (x.n + y.n - together) AS similarity
          FROM pairs JOIN viewers x ON x.mediaId = a JOIN viewers y ON y.mediaId = b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, together DESC, b) AS rank FROM rated)
SELECT a AS mediaId, b AS also_mediaId, together::BIGINT AS together, similarity, rank::INTEGER AS rank FROM ranked WHERE rank <= 10
