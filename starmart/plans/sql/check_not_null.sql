-- One row per staged ticket and required column holding NULL.
SELECT *, 'customer_id' AS column_name FROM after_sales_raw WHERE customer_id IS NULL
UNION ALL SELECT *, 'model' FROM after_sales_raw WHERE model IS NULL
UNION ALL SELECT *, 'service_date' FROM after_sales_raw WHERE service_date IS NULL
UNION ALL SELECT *, 'service_type' FROM after_sales_raw WHERE service_type IS NULL
