SELECT *
FROM $silver_order_items
JOIN $silver_products USING (product_id)
JOIN $silver_sellers USING (seller_id)
