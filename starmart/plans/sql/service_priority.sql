-- Non-NULL tickets per staged (service_date, vin, customer_id), banded.
SELECT service_date, vin, customer_id, count(service_ticket) AS count_service,
       CASE WHEN count(service_ticket) > 10 THEN 'HIGH'
            WHEN count(service_ticket) >= 5 THEN 'MED'
            ELSE 'LOW' END AS priority
FROM after_sales_raw
GROUP BY service_date, vin, customer_id
