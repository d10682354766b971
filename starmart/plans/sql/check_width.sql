-- Staged sales wider than the sales fact allows.
SELECT *, 'vin' AS column_name, CAST(length(vin) AS INT) AS chars FROM sales_raw WHERE length(vin) > 17
UNION ALL
SELECT *, 'model', CAST(length(model) AS INT) FROM sales_raw WHERE length(model) > 30
