WITH pf AS (SELECT file, string_split(value, chr(1)) AS f FROM play_lines)
SELECT file, f[1] AS mac, f[2] AS version, f[3] AS typecode, f[4] AS sp, f[5] AS region, f[6] AS area, CAST(f[7] AS INTEGER) AS mediaId, f[8] AS mediaName, CAST(f[9] AS INTEGER) AS columnId, f[10] AS columnName, CAST(f[11] AS INTEGER) AS contentId, f[12] AS contentName, CAST(f[13] AS BIGINT) AS showTimeLength, f[14] AS endPlayTime, f[15] AS startPlayTime, CAST(f[16] AS BIGINT) AS playTimeLength, CAST(f[17] AS INTEGER) AS playType, CAST(f[18] AS INTEGER) AS chargeType, f[19] AS month
FROM pf WHERE len(f) >= 19
  AND regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[11], '-?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[13], '-?[0-9]+') AND TRY_CAST(f[13] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[16], '-?[0-9]+') AND TRY_CAST(f[16] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[17], '-?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[18], '-?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL
