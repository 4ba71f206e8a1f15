WITH urls AS (SELECT string_split(value, chr(9)) AS f FROM web_hits),
counts AS (SELECT f[2] AS url, count(*)::BIGINT AS hits FROM urls WHERE len(f) >= 2 GROUP BY f[2]),
hits AS (SELECT url, CASE WHEN contains(url, '://') THEN regexp_extract(url, '://(?:[^/?#@]*@)?([^/?#:]*)', 1) END AS host, hits FROM counts),
ranked AS (SELECT host, url, hits, row_number() OVER (PARTITION BY host ORDER BY hits DESC, url ASC)::INTEGER AS rank FROM hits)
SELECT host, url, hits, rank FROM ranked WHERE rank <= 2 AND host IS NOT NULL
