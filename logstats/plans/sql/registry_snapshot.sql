SELECT id, provinceId, cityId, countyId, areaCode, customerId, customerName, replace(mac, ':', '') AS mac, status FROM hotel_devices
