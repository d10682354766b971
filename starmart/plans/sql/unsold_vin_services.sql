-- Serviced VINs never sold here, with their ticket rows.
SELECT vin, count(*) AS tickets FROM after_sales_raw
WHERE vin IS NOT NULL AND vin NOT IN (SELECT vin FROM sales_raw WHERE vin IS NOT NULL)
GROUP BY vin
