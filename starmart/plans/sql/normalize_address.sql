-- Street word shortened, punctuation and non-ASCII deleted, lower-cased.
SELECT id, address,
       lower(regexp_replace(replace(address, 'Jalan', 'Jl'), '[^a-zA-Z0-9 ]', '', 'g')) AS address_clean
FROM customer_addresses
