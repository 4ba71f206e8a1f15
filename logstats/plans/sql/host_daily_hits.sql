WITH urls AS (SELECT string_split(value, chr(9)) AS f FROM web_hits),
dated AS (SELECT CASE WHEN regexp_full_match(f[1], '[0-9]{8}.*') THEN TRY_STRPTIME(substr(f[1], 1, 8), '%Y%m%d')::DATE END AS day, f[2] AS url
          FROM urls WHERE len(f) >= 2)
SELECT day, CASE WHEN contains(url, '://') THEN regexp_extract(url, '://(?:[^/?#@]*@)?([^/?#:]*)', 1) END AS host, count(*)::BIGINT AS hits
FROM dated WHERE day IS NOT NULL GROUP BY 1, 2
