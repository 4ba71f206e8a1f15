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
timed AS (SELECT DISTINCT value, region, TRY_CAST(startPlayTime AS TIMESTAMP) AS s FROM play
          WHERE regexp_full_match(startPlayTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
span AS (SELECT min(s)::DATE AS first_day, max(s)::DATE AS last_day, last_day - 7 AS as_of FROM timed),
weeks AS (SELECT greatest(1, least(4, (as_of - first_day + 1) // 7)) AS n FROM span),
hours AS (SELECT region, date_trunc('hour', s) AS hour, count(*) AS n FROM timed WHERE s IS NOT NULL GROUP BY 1, 2),
ahead AS (SELECT region, unnest(generate_series(as_of::TIMESTAMP + INTERVAL 1 DAY, as_of::TIMESTAMP + INTERVAL 191 HOUR, INTERVAL 1 HOUR)) AS hour
          FROM (SELECT DISTINCT region FROM hours, span WHERE hour::DATE <= as_of), span)
SELECT a.region, a.hour, coalesce(any_value(h.n) FILTER (h.hour = a.hour), 0)::BIGINT AS plays,
       coalesce(sum(h.n) FILTER (h.hour < a.hour), 0) / (SELECT n FROM weeks) AS forecast
FROM ahead a LEFT JOIN hours h ON h.region = a.region AND h.hour IN (
    a.hour, a.hour - INTERVAL 7 DAY, a.hour - INTERVAL 14 DAY, a.hour - INTERVAL 21 DAY, a.hour - INTERVAL 28 DAY)
GROUP BY 1, 2
