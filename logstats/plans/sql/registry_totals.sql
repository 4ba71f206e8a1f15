WITH reg AS (SELECT id, provinceId, cityId, countyId, areaCode, customerId, customerName, replace(mac, ':', '') AS mac, status FROM hotel_devices),
regtotal AS (SELECT (count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END))::BIGINT AS devices,
                    (count(DISTINCT customerId) + max(CASE WHEN customerId IS NULL THEN 1 ELSE 0 END))::BIGINT AS hotels FROM reg)
SELECT devices, hotels FROM regtotal
