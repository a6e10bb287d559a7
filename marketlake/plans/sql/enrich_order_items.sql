SELECT order_item_id, order_id, order_date, item_status, quantity, line_total, product_id, product_name, category,
    seller_id, shop_name, seller.city AS seller_city, customer_id, customer.city AS customer_city
FROM $silver_order_items
LEFT JOIN $silver_products USING (product_id)
LEFT JOIN $silver_sellers seller USING (seller_id)
LEFT JOIN $silver_customers customer USING (customer_id)
