SELECT entity, record_id, count(*) AS rows_appended
FROM (
    SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id FROM $new_landed_items
    UNION ALL SELECT 'customers', customer_id FROM $new_customers
    UNION ALL SELECT 'products', product_id FROM $new_products
    UNION ALL SELECT 'sellers', seller_id FROM $new_sellers
)
GROUP BY entity, record_id
