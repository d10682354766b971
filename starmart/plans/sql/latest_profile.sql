-- Name and address of each customer's highest-key version.
SELECT src_customer_id, customer_sk, name, address FROM (
    SELECT *, row_number() OVER (PARTITION BY src_customer_id ORDER BY customer_sk DESC) AS rn
    FROM dim_customer_prior
) WHERE rn = 1
