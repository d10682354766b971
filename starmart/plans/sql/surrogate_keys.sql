-- Distinct staged customers numbered above the stored maximum key, in order
-- of id, created_at, name, dob (NULLs first, code-point order).
WITH d AS (SELECT DISTINCT id, name, dob, created_at FROM customers_raw)
SELECT id, name, dob, created_at,
       (SELECT coalesce(max(customer_sk), 0) FROM dim_customer_prior)
       + row_number() OVER (ORDER BY id ASC NULLS FIRST, created_at ASC NULLS FIRST,
                                     name ASC NULLS FIRST, dob ASC NULLS FIRST) AS customer_sk
FROM d
