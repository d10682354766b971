-- Customer and address pairs with their dimension values and rule reasons.
WITH cand AS (
    SELECT c.id, c.name, c.dob, c.created_at,
           a.id AS address_id, a.address, a.city, a.province, a.created_at AS address_created_at,
           regexp_replace(c.id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS k,
           regexp_replace(c.created_at, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS rc,
           regexp_replace(a.created_at, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ac,
           c.dob LIKE '%/%/%' AS slashes,
           strlen(split_part(c.dob, '/', 1)) AS first_bytes
    FROM customers_raw c LEFT JOIN customer_addresses a ON c.id = a.customer_id
), typed AS (
    SELECT *,
        CASE WHEN regexp_matches(k, '^[+-]?\d+$') THEN try_cast(k AS BIGINT) END AS src_customer_id,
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
        coalesce((slashes AND (first_bytes <= 2 OR first_bytes = 4)) OR dob LIKE '%-%-%', false) AS dob_shaped,
        lower(regexp_replace(replace(address, 'Jalan', 'Jl'), '[^a-zA-Z0-9 ]', '', 'g')) AS address_clean,
        upper(city) AS city_upper,
        upper(province) AS province_upper,
        CASE WHEN regexp_matches(rc, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
              AND try_cast(substr(rc, 12, 2) AS INT) <= 23
              AND try_cast(substr(rc, 15, 2) AS INT) <= 59
              AND try_cast(substr(rc, 18, 2) AS INT) <= 59
        THEN try(make_timestamp(
                 try_cast(substr(rc, 1, 4) AS BIGINT), try_cast(substr(rc, 6, 2) AS BIGINT),
                 try_cast(substr(rc, 9, 2) AS BIGINT), try_cast(substr(rc, 12, 2) AS BIGINT),
                 try_cast(substr(rc, 15, 2) AS BIGINT), try_cast(substr(rc, 18, 2) AS DOUBLE)))
             + to_milliseconds(CAST(floor((try_cast(rpad(substr(rc, 21), 6, '0') AS BIGINT) + 500) / 1000) AS BIGINT))
        END AS registration_date,
        CASE WHEN regexp_matches(ac, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
              AND try_cast(substr(ac, 12, 2) AS INT) <= 23
              AND try_cast(substr(ac, 15, 2) AS INT) <= 59
              AND try_cast(substr(ac, 18, 2) AS INT) <= 59
        THEN try(make_timestamp(
                 try_cast(substr(ac, 1, 4) AS BIGINT), try_cast(substr(ac, 6, 2) AS BIGINT),
                 try_cast(substr(ac, 9, 2) AS BIGINT), try_cast(substr(ac, 12, 2) AS BIGINT),
                 try_cast(substr(ac, 15, 2) AS BIGINT), try_cast(substr(ac, 18, 2) AS DOUBLE)))
             + to_milliseconds(CAST(floor((try_cast(rpad(substr(ac, 21), 6, '0') AS BIGINT) + 500) / 1000) AS BIGINT))
        END AS address_updated_at
    FROM cand
)
SELECT *,
    list_sort(list_filter([
        CASE WHEN src_customer_id IS NULL THEN 'id_bad' END,
        CASE WHEN name IS NULL THEN 'name_null' END,
        CASE WHEN length(name) > 100 THEN 'name_width' END,
        CASE WHEN dob_shaped AND dob_date IS NULL THEN 'dob_bad' END,
        CASE WHEN created_at IS NOT NULL AND registration_date IS NULL THEN 'registration_bad' END,
        CASE WHEN address_created_at IS NOT NULL AND address_updated_at IS NULL THEN 'address_time_bad' END,
        CASE WHEN length(address_clean) > 255 THEN 'address_width' END,
        CASE WHEN length(city_upper) > 50 THEN 'city_width' END,
        CASE WHEN length(province_upper) > 50 THEN 'province_width' END
    ], lambda x: x IS NOT NULL)) AS reasons
FROM typed
