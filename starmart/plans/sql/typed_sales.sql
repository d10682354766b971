-- Staged sales of known customers (by the id rule, any stored version) with
-- the reasons the sales fact load rejects them.
WITH t AS (
    SELECT s.*,
        regexp_replace(customer_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS k,
        regexp_replace(invoice_date, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS d,
        regexp_replace(replace(price, '.', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS p,
        regexp_replace(created_at, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS c
    FROM sales_raw s
), typed AS (
    SELECT vin, customer_id, model, invoice_date, price, created_at,
        CASE WHEN regexp_matches(k, '^[+-]?\d+$') THEN try_cast(k AS BIGINT) END AS customer_key,
        CASE WHEN regexp_matches(d, '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS invoice_day,
        CASE WHEN regexp_matches(p, '^[+-]?\d+$') THEN try_cast(p AS BIGINT) END AS price_value,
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
)
SELECT vin, customer_id, model, invoice_date, price, created_at,
    list_sort(list_filter([
        CASE WHEN length(vin) > 17 THEN 'vin_width' END,
        CASE WHEN model IS NULL THEN 'model_null' END,
        CASE WHEN length(model) > 30 THEN 'model_width' END,
        CASE WHEN invoice_date IS NULL THEN 'invoice_date_null' END,
        CASE WHEN invoice_date IS NOT NULL AND invoice_day IS NULL THEN 'invoice_date_bad' END,
        CASE WHEN price IS NULL THEN 'price_null' END,
        CASE WHEN price IS NOT NULL AND price_value IS NULL THEN 'price_bad' END,
        CASE WHEN created_at IS NOT NULL AND transaction_date IS NULL THEN 'created_at_bad' END
    ], lambda x: x IS NOT NULL)) AS reasons
FROM typed
WHERE customer_key IN (SELECT src_customer_id FROM dim_customer_prior)
