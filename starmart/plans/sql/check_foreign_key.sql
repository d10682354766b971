-- Staged sales and tickets whose customer text names no stored customer.
WITH ids AS (
    SELECT DISTINCT src_customer_id FROM dim_customer_prior
), rows AS (
    SELECT 'sales' AS source, customer_id FROM sales_raw
    UNION ALL
    SELECT 'service', customer_id FROM after_sales_raw
), keyed AS (
    SELECT source, customer_id,
           regexp_replace(customer_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS s
    FROM rows
)
SELECT source, customer_id, count(*) AS rows
FROM keyed
WHERE NOT EXISTS (
    SELECT 1 FROM ids
    WHERE ids.src_customer_id = (CASE WHEN regexp_matches(s, '^[+-]?\d+$') THEN try_cast(s AS BIGINT) END)
)
GROUP BY source, customer_id
