-- Each staged sale with every stored version of its customer.
SELECT s.vin, s.customer_id, s.model, s.invoice_date, s.price, s.created_at, d.customer_sk
FROM (
    SELECT *, regexp_replace(customer_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS k FROM sales_raw
) s
JOIN dim_customer_prior d
  ON d.src_customer_id = (CASE WHEN regexp_matches(s.k, '^[+-]?\d+$') THEN try_cast(s.k AS BIGINT) END)
