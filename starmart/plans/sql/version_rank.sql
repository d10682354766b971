-- Versions numbered from the newest per customer.
SELECT customer_sk, src_customer_id,
       CAST(row_number() OVER (PARTITION BY src_customer_id ORDER BY customer_sk DESC) AS INT) AS version_rank
FROM dim_customer_prior
