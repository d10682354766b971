-- Staged tickets typed to the service fact's columns, with the columns whose
-- text did not convert.
WITH t AS (
    SELECT *,
        regexp_replace(customer_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS k,
        regexp_replace(service_date, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS d,
        regexp_replace(created_at, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS c
    FROM after_sales_raw
), typed AS (
    SELECT service_ticket, vin, model, customer_id, service_date AS raw_date, created_at,
        CASE WHEN regexp_matches(d, '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS service_date,
        rtrim(service_type, ' ') AS service_type,
        CASE WHEN regexp_matches(k, '^[+-]?\d+$') THEN try_cast(k AS BIGINT) END AS customer_key,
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
SELECT service_ticket, vin, model, service_date, service_type, customer_key, transaction_date,
       list_filter([
           CASE WHEN customer_id IS NOT NULL AND customer_key IS NULL THEN 'customer_key' END,
           CASE WHEN raw_date IS NOT NULL AND service_date IS NULL THEN 'service_date' END,
           CASE WHEN created_at IS NOT NULL AND transaction_date IS NULL THEN 'transaction_date' END
       ], lambda x: x IS NOT NULL) AS bad_columns
FROM typed
