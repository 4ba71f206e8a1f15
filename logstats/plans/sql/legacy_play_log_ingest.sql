WITH pf AS (SELECT file, string_split(value, chr(1)) AS f FROM legacy_play_lines)
SELECT file, f[1] AS mac, f[2] AS version, f[3] AS typecode, f[4] AS sp, f[5] AS region, f[6] AS area, f[7] AS mediaName, f[8] AS columnName, f[9] AS contentName, CAST(f[10] AS INTEGER) AS contentId, f[11] AS definition, CAST(f[12] AS INTEGER) AS mediaId, CAST(f[13] AS INTEGER) AS columnId, CAST(f[14] AS BIGINT) AS showTimeLength, f[15] AS endPlayTime, f[16] AS startPlayTime, CAST(f[17] AS INTEGER) AS playType, CAST(f[18] AS BIGINT) AS playTimeLength, CAST(f[19] AS INTEGER) AS chargeType
FROM pf WHERE len(f) >= 19
  AND regexp_full_match(f[10], '-?[0-9]+') AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[12], '-?[0-9]+') AND TRY_CAST(f[12] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[13], '-?[0-9]+') AND TRY_CAST(f[13] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[14], '-?[0-9]+') AND TRY_CAST(f[14] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[17], '-?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[18], '-?[0-9]+') AND TRY_CAST(f[18] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[19], '-?[0-9]+') AND TRY_CAST(f[19] AS INTEGER) IS NOT NULL
