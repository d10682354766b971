-- City and province in upper case.
SELECT id, city, province, upper(city) AS city_upper, upper(province) AS province_upper
FROM customer_addresses
