-- Per column of the four staging tables: rows, NULLs, blanks, longest value, distinct values.
SELECT 'customers_raw' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls,
       count(*) FILTER (WHERE regexp_matches(id, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(id)) AS INT) AS max_chars, count(DISTINCT id) AS distinct_values
FROM customers_raw
UNION ALL
SELECT 'customers_raw' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count(name) AS nulls,
       count(*) FILTER (WHERE regexp_matches(name, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(name)) AS INT) AS max_chars, count(DISTINCT name) AS distinct_values
FROM customers_raw
UNION ALL
SELECT 'customers_raw' AS table_name, 'dob' AS column_name, count(*) AS rows, count(*) - count(dob) AS nulls,
       count(*) FILTER (WHERE regexp_matches(dob, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(dob)) AS INT) AS max_chars, count(DISTINCT dob) AS distinct_values
FROM customers_raw
UNION ALL
SELECT 'customers_raw' AS table_name, 'created_at' AS column_name, count(*) AS rows, count(*) - count(created_at) AS nulls,
       count(*) FILTER (WHERE regexp_matches(created_at, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(created_at)) AS INT) AS max_chars, count(DISTINCT created_at) AS distinct_values
FROM customers_raw
UNION ALL
SELECT 'customer_addresses' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls,
       count(*) FILTER (WHERE regexp_matches(id, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(id)) AS INT) AS max_chars, count(DISTINCT id) AS distinct_values
FROM customer_addresses
UNION ALL
SELECT 'customer_addresses' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls,
       count(*) FILTER (WHERE regexp_matches(customer_id, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(customer_id)) AS INT) AS max_chars, count(DISTINCT customer_id) AS distinct_values
FROM customer_addresses
UNION ALL
SELECT 'customer_addresses' AS table_name, 'address' AS column_name, count(*) AS rows, count(*) - count(address) AS nulls,
       count(*) FILTER (WHERE regexp_matches(address, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(address)) AS INT) AS max_chars, count(DISTINCT address) AS distinct_values
FROM customer_addresses
UNION ALL
SELECT 'customer_addresses' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) - count(city) AS nulls,
       count(*) FILTER (WHERE regexp_matches(city, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(city)) AS INT) AS max_chars, count(DISTINCT city) AS distinct_values
FROM customer_addresses
UNION ALL
SELECT 'customer_addresses' AS table_name, 'province' AS column_name, count(*) AS rows, count(*) - count(province) AS nulls,
       count(*) FILTER (WHERE regexp_matches(province, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(province)) AS INT) AS max_chars, count(DISTINCT province) AS distinct_values
FROM customer_addresses
UNION ALL
SELECT 'customer_addresses' AS table_name, 'created_at' AS column_name, count(*) AS rows, count(*) - count(created_at) AS nulls,
       count(*) FILTER (WHERE regexp_matches(created_at, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(created_at)) AS INT) AS max_chars, count(DISTINCT created_at) AS distinct_values
FROM customer_addresses
UNION ALL
SELECT 'sales_raw' AS table_name, 'vin' AS column_name, count(*) AS rows, count(*) - count(vin) AS nulls,
       count(*) FILTER (WHERE regexp_matches(vin, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(vin)) AS INT) AS max_chars, count(DISTINCT vin) AS distinct_values
FROM sales_raw
UNION ALL
SELECT 'sales_raw' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls,
       count(*) FILTER (WHERE regexp_matches(customer_id, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(customer_id)) AS INT) AS max_chars, count(DISTINCT customer_id) AS distinct_values
FROM sales_raw
UNION ALL
SELECT 'sales_raw' AS table_name, 'model' AS column_name, count(*) AS rows, count(*) - count(model) AS nulls,
       count(*) FILTER (WHERE regexp_matches(model, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(model)) AS INT) AS max_chars, count(DISTINCT model) AS distinct_values
FROM sales_raw
UNION ALL
SELECT 'sales_raw' AS table_name, 'invoice_date' AS column_name, count(*) AS rows, count(*) - count(invoice_date) AS nulls,
       count(*) FILTER (WHERE regexp_matches(invoice_date, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(invoice_date)) AS INT) AS max_chars, count(DISTINCT invoice_date) AS distinct_values
FROM sales_raw
UNION ALL
SELECT 'sales_raw' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) - count(price) AS nulls,
       count(*) FILTER (WHERE regexp_matches(price, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(price)) AS INT) AS max_chars, count(DISTINCT price) AS distinct_values
FROM sales_raw
UNION ALL
SELECT 'sales_raw' AS table_name, 'created_at' AS column_name, count(*) AS rows, count(*) - count(created_at) AS nulls,
       count(*) FILTER (WHERE regexp_matches(created_at, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(created_at)) AS INT) AS max_chars, count(DISTINCT created_at) AS distinct_values
FROM sales_raw
UNION ALL
SELECT 'after_sales_raw' AS table_name, 'service_ticket' AS column_name, count(*) AS rows, count(*) - count(service_ticket) AS nulls,
       count(*) FILTER (WHERE regexp_matches(service_ticket, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(service_ticket)) AS INT) AS max_chars, count(DISTINCT service_ticket) AS distinct_values
FROM after_sales_raw
UNION ALL
SELECT 'after_sales_raw' AS table_name, 'vin' AS column_name, count(*) AS rows, count(*) - count(vin) AS nulls,
       count(*) FILTER (WHERE regexp_matches(vin, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(vin)) AS INT) AS max_chars, count(DISTINCT vin) AS distinct_values
FROM after_sales_raw
UNION ALL
SELECT 'after_sales_raw' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls,
       count(*) FILTER (WHERE regexp_matches(customer_id, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(customer_id)) AS INT) AS max_chars, count(DISTINCT customer_id) AS distinct_values
FROM after_sales_raw
UNION ALL
SELECT 'after_sales_raw' AS table_name, 'model' AS column_name, count(*) AS rows, count(*) - count(model) AS nulls,
       count(*) FILTER (WHERE regexp_matches(model, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(model)) AS INT) AS max_chars, count(DISTINCT model) AS distinct_values
FROM after_sales_raw
UNION ALL
SELECT 'after_sales_raw' AS table_name, 'service_date' AS column_name, count(*) AS rows, count(*) - count(service_date) AS nulls,
       count(*) FILTER (WHERE regexp_matches(service_date, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(service_date)) AS INT) AS max_chars, count(DISTINCT service_date) AS distinct_values
FROM after_sales_raw
UNION ALL
SELECT 'after_sales_raw' AS table_name, 'service_type' AS column_name, count(*) AS rows, count(*) - count(service_type) AS nulls,
       count(*) FILTER (WHERE regexp_matches(service_type, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(service_type)) AS INT) AS max_chars, count(DISTINCT service_type) AS distinct_values
FROM after_sales_raw
UNION ALL
SELECT 'after_sales_raw' AS table_name, 'created_at' AS column_name, count(*) AS rows, count(*) - count(created_at) AS nulls,
       count(*) FILTER (WHERE regexp_matches(created_at, '^[ \t\n\r\x{00A0}]*$')) AS blanks,
       CAST(max(length(created_at)) AS INT) AS max_chars, count(DISTINCT created_at) AS distinct_values
FROM after_sales_raw
