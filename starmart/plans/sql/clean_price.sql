-- Prices with every dot deleted, read as 64-bit integers.
WITH t AS (
    SELECT price,
           regexp_replace(replace(price, '.', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS s
    FROM sales_raw
)
SELECT price,
       CASE WHEN regexp_matches(s, '^[+-]?\d+$') THEN try_cast(s AS BIGINT) END AS price_value,
       (price IS NOT NULL
        AND (CASE WHEN regexp_matches(s, '^[+-]?\d+$') THEN try_cast(s AS BIGINT) END) IS NULL) AS bad
FROM t
