-- Address record numbers that are NULL or repeated.
SELECT id, count(*) AS rows FROM customer_addresses
GROUP BY id HAVING id IS NULL OR count(*) > 1
