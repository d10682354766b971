-- Accepted staged sales keyed to the current version of a known customer.
WITH t AS (
    SELECT s.*,
        regexp_replace(customer_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS k,
        regexp_replace(invoice_date, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS d,
        regexp_replace(replace(price, '.', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS p,
        regexp_replace(created_at, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS c
    FROM sales_raw s
), typed AS (
    SELECT vin, model,
        CASE WHEN regexp_matches(k, '^[+-]?\d+$') THEN try_cast(k AS BIGINT) END AS customer_key,
        CASE WHEN regexp_matches(d, '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS invoice_day,
        CASE WHEN regexp_matches(p, '^[+-]?\d+$') THEN try_cast(p AS BIGINT) END AS price_value,
        invoice_date, price, created_at,
        CASE WHEN regexp_matches(c, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
              AND try_cast(substr(c, 12, 2) AS INT) <= 23
              AND try_cast(substr(c, 15, 2) AS INT) <= 59
              AND try_cast(substr(c, 18, 2) AS INT) <= 59
        THEN try(make_timestamp(
                 try_cast(substr(c, 1, 4) AS BIGINT), try_cast(substr(c, 6, 2) AS BIGINT),
                 try_cast(substr(c, 9, 2) AS BIGINT), try_cast(substr(c, 12, 2) AS BIGINT),
                 try_cast(substr(c, 15, 2) AS BIGINT), try_cast(substr(c, 18, 2) AS DOUBLE)))
             + to_milliseconds(CAST(floor((try_cast(rpad(substr(c, 21), 6, '0') AS BIGINT) + 500) / 1000) AS BIGINT))
        END AS transaction_date
    FROM t
), latest AS (
    SELECT src_customer_id, max(customer_sk) AS customer_sk FROM dim_customer_prior GROUP BY 1
)
SELECT typed.vin, latest.customer_sk, typed.model, typed.invoice_day AS invoice_date,
       typed.price_value AS price, typed.transaction_date
FROM typed JOIN latest ON latest.src_customer_id = typed.customer_key
WHERE coalesce(length(vin), 0) <= 17
  AND model IS NOT NULL AND length(model) <= 30
  AND invoice_day IS NOT NULL
  AND price_value IS NOT NULL
  AND (created_at IS NULL OR transaction_date IS NOT NULL)
