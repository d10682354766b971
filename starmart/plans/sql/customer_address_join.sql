-- Staged customers left-joined to their address records as exact text.
SELECT c.id, c.name, c.dob, c.created_at,
       a.id AS address_id, a.address, a.city, a.province, a.created_at AS address_created_at
FROM customers_raw c LEFT JOIN customer_addresses a ON c.id = a.customer_id
