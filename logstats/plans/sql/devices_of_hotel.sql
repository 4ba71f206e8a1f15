WITH top AS (SELECT customerId FROM hotel_devices GROUP BY customerId ORDER BY count(*) DESC, customerId ASC LIMIT 1)
SELECT id, provinceId, cityId, countyId, areaCode, customerId, customerName, replace(mac, ':', '') AS mac, status
FROM hotel_devices WHERE customerId = (SELECT customerId FROM top)
