-- Address times by the time rule, rounded half up to milliseconds.
WITH t AS (
    SELECT id, created_at,
           regexp_replace(created_at, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS s
    FROM customer_addresses
), v AS (
    SELECT id, created_at,
        CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
              AND try_cast(substr(s, 12, 2) AS INT) <= 23
              AND try_cast(substr(s, 15, 2) AS INT) <= 59
              AND try_cast(substr(s, 18, 2) AS INT) <= 59
        THEN try(make_timestamp(
                 try_cast(substr(s, 1, 4) AS BIGINT), try_cast(substr(s, 6, 2) AS BIGINT),
                 try_cast(substr(s, 9, 2) AS BIGINT), try_cast(substr(s, 12, 2) AS BIGINT),
                 try_cast(substr(s, 15, 2) AS BIGINT), try_cast(substr(s, 18, 2) AS DOUBLE)))
             + to_milliseconds(CAST(floor((try_cast(rpad(substr(s, 21), 6, '0') AS BIGINT) + 500) / 1000) AS BIGINT))
        END AS created_ts
    FROM t
)
SELECT id, created_at, created_ts, (created_at IS NOT NULL AND created_ts IS NULL) AS bad
FROM v
