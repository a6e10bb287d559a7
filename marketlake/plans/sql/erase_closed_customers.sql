WITH remaining AS (SELECT DISTINCT customer_id FROM customers_later WHERE customer_id IS NOT NULL),
closed AS (
    SELECT DISTINCT customer_id AS closed_id FROM customers ANTI JOIN remaining USING (customer_id)
    WHERE customer_id IS NOT NULL AND EXISTS (FROM remaining)
),
stored AS (
    SELECT 'bronze' AS layer, 'customers' AS entity, customer_id FROM customers
    UNION ALL SELECT 'bronze', 'order_items', customer_id FROM order_items
    UNION ALL SELECT 'bronze', 'order_headers', customer_id FROM order_headers
    UNION ALL SELECT 'silver', 'customers', customer_id FROM $silver_customers
    UNION ALL SELECT 'silver', 'order_items', customer_id FROM $silver_order_items
)
SELECT layer, entity, nullif(stored.customer_id, closed_id) AS customer_id, count(*) AS row_count
FROM stored LEFT JOIN closed ON stored.customer_id = closed_id
WHERE entity <> 'customers' OR closed_id IS NULL
GROUP BY ALL
