WITH per_seller AS (
    SELECT seller_id, shop_name, count(DISTINCT product_id) AS product_count, max(order_date) AS last_sale_date
    FROM $silver_sellers
    LEFT JOIN $silver_products USING (seller_id)
    LEFT JOIN $completed_items USING (product_id)
    WHERE status = 'Active'
    GROUP BY ALL
)
SELECT *, CAST((SELECT max(order_date) FROM $silver_order_items) - last_sale_date AS INTEGER) AS idle_days
FROM per_seller
WHERE last_sale_date IS NULL OR last_sale_date + 90 <= (SELECT max(order_date) FROM $silver_order_items)
