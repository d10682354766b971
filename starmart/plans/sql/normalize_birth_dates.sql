-- Birth dates by shape: d/m/Y, Y/m/d or Y-m-d, checked on the text as stored.
WITH s AS (
    SELECT id, dob,
           dob LIKE '%/%/%' AS slashes,
           strlen(split_part(dob, '/', 1)) AS first_bytes
    FROM customers_raw
), v AS (
    SELECT id, dob,
        CASE
            WHEN slashes AND first_bytes <= 2 THEN
                CASE WHEN regexp_matches(dob, '^\d{1,2}/\d{1,2}/\d{4}$')
                     THEN CAST(try_strptime(dob, '%d/%m/%Y') AS DATE) END
            WHEN slashes AND first_bytes = 4 THEN
                CASE WHEN regexp_matches(dob, '^\d{4}/\d{1,2}/\d{1,2}$')
                     THEN CAST(try_strptime(dob, '%Y/%m/%d') AS DATE) END
            WHEN dob LIKE '%-%-%' THEN
                CASE WHEN regexp_matches(dob, '^\d{4}-\d{1,2}-\d{1,2}$')
                     THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END
        END AS dob_date,
        coalesce((slashes AND (first_bytes <= 2 OR first_bytes = 4)) OR dob LIKE '%-%-%', false) AS shaped
    FROM s
)
SELECT id, dob, dob_date, (shaped AND dob_date IS NULL) AS bad FROM v
