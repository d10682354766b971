-- Rows, distinct rows and repeated rows per staging table.
SELECT 'customers_raw' AS table_name, (SELECT count(*) FROM customers_raw) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers_raw)) AS distinct_rows,
       (SELECT count(*) FROM customers_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers_raw)) AS repeated_rows
UNION ALL
SELECT 'customer_addresses', (SELECT count(*) FROM customer_addresses),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_addresses)),
       (SELECT count(*) FROM customer_addresses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_addresses))
UNION ALL
SELECT 'sales_raw', (SELECT count(*) FROM sales_raw),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_raw)),
       (SELECT count(*) FROM sales_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_raw))
UNION ALL
SELECT 'after_sales_raw', (SELECT count(*) FROM after_sales_raw),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM after_sales_raw)),
       (SELECT count(*) FROM after_sales_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM after_sales_raw))
