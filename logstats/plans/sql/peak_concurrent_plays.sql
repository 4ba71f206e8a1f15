WITH pf AS (SELECT file, value, string_split(value, chr(1)) AS f FROM play_lines),
play AS (SELECT value, f[1] AS mac, TRY_CAST(f[7] AS INTEGER) AS mediaId, f[8] AS mediaName, f[14] AS endPlayTime,
                f[15] AS startPlayTime, TRY_CAST(f[16] AS BIGINT) AS playTimeLength, f[19] AS month
         FROM pf WHERE len(f) >= 19
           AND regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[11], '-?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[13], '-?[0-9]+') AND TRY_CAST(f[13] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[16], '-?[0-9]+') AND TRY_CAST(f[16] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[17], '-?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[18], '-?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL),
timed AS (SELECT DISTINCT value, TRY_CAST(startPlayTime AS TIMESTAMP) AS s, TRY_CAST(endPlayTime AS TIMESTAMP) AS e FROM play
          WHERE regexp_full_match(startPlayTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND regexp_full_match(endPlayTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
runs AS (SELECT s, e FROM timed WHERE e > s AND e <= s + INTERVAL 24 HOUR),
parts AS (SELECT s::DATE AS day, s, least(e, s::DATE + INTERVAL 1 DAY) AS e FROM runs
          UNION ALL SELECT e::DATE, e::DATE::TIMESTAMP, e FROM runs WHERE e::DATE > s::DATE AND e > e::DATE::TIMESTAMP),
changes AS (SELECT day, s AS moment, 1 AS step FROM parts UNION ALL SELECT day, e, -1 FROM parts),
moments AS (SELECT day, moment, sum(step) AS step FROM changes GROUP BY 1, 2),
running AS (SELECT day, moment, sum(step) OVER (PARTITION BY day ORDER BY moment) AS n FROM moments)
SELECT day, n::BIGINT AS peak, moment AS peak_time FROM running QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, moment) = 1
