-- Price bands over the cleaned price.
WITH t AS (
    SELECT price,
           regexp_replace(replace(price, '.', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS s
    FROM sales_raw
), v AS (
    SELECT price, CASE WHEN regexp_matches(s, '^[+-]?\d+$') THEN try_cast(s AS BIGINT) END AS price_value
    FROM t
)
SELECT price, price_value,
       CASE WHEN price_value BETWEEN 100000000 AND 250000000 THEN 'LOW'
            WHEN price_value > 250000000 AND price_value <= 400000000 THEN 'MEDIUM'
            WHEN price_value > 400000000 THEN 'HIGH'
            ELSE 'UNDEFINED' END AS class
FROM v
