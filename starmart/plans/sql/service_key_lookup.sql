-- Each staged ticket with its customer's highest-key version.
SELECT t.service_ticket, t.vin, t.customer_id, t.model, t.service_date, t.service_type, t.created_at,
       d.customer_sk
FROM (
    SELECT *, regexp_replace(customer_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS k FROM after_sales_raw
) t
JOIN (SELECT src_customer_id, max(customer_sk) AS customer_sk FROM dim_customer_prior GROUP BY 1) d
  ON d.src_customer_id = (CASE WHEN regexp_matches(t.k, '^[+-]?\d+$') THEN try_cast(t.k AS BIGINT) END)
