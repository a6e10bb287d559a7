WITH bronze AS (
    SELECT 'order_items' AS entity, CASE WHEN order_id IS NOT NULL THEN CAST(order_item_id AS VARCHAR) END AS id
    FROM order_items
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'sellers', seller_id FROM sellers
),
silver AS (
    SELECT 'order_items' AS entity, count(*) AS silver_rows,
        3 * count(*) - count(order_date) - count(estimated_delivery_start) - count(estimated_delivery_end) AS null_dates
    FROM $silver_order_items
    UNION ALL SELECT 'customers', count(*), 2 * count(*) - count(dob) - count(registration_date) FROM $silver_customers
    UNION ALL SELECT 'products', count(*), 0 FROM $silver_products
    UNION ALL SELECT 'sellers', count(*), count(*) - count(join_date) FROM $silver_sellers
)
SELECT entity, count(bronze.entity) AS bronze_rows, count(bronze.entity) - count(id) AS missing_id_rows,
    count(id) - count(DISTINCT id) AS duplicate_rows, silver_rows, null_dates
FROM silver
LEFT JOIN bronze USING (entity)
GROUP BY entity, silver_rows, null_dates
