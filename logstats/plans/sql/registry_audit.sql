WITH lf AS (SELECT string_split(value, chr(1)) AS f FROM launch_lines),
seen AS (SELECT DISTINCT f[1] AS spelling, upper(f[1]) AS box FROM lf
         WHERE len(f) >= 6 AND regexp_full_match(f[6], '[0-9]{8}') AND regexp_full_match(f[1], '[0-9A-Fa-f]{12}')),
rows AS (SELECT id, customerId, replace(mac, ':', '') AS spelling FROM hotel_devices),
listed AS (SELECT *, upper(spelling) AS box FROM rows WHERE regexp_full_match(spelling, '[0-9A-Fa-f]{12}'))
SELECT 'bad_address' AS problem, id AS item, list_sort(list(DISTINCT customerId)) AS hotels
FROM rows WHERE spelling IS NULL OR NOT regexp_full_match(spelling, '[0-9A-Fa-f]{12}') GROUP BY id
UNION ALL SELECT 'several_hotels', box, list_sort(list(DISTINCT customerId)) FROM listed GROUP BY box HAVING count(DISTINCT customerId) > 1
UNION ALL SELECT DISTINCT 'unregistered', box, CAST([] AS VARCHAR[]) FROM seen WHERE box NOT IN (SELECT box FROM listed)
UNION ALL SELECT 'missed', box, list_sort(list(DISTINCT customerId)) FROM listed WHERE box IN (SELECT box FROM seen)
  GROUP BY box HAVING NOT bool_or(spelling IN (SELECT spelling FROM seen))
