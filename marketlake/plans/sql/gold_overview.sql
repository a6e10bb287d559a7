SELECT 'daily_sales' AS report, CAST(order_date AS VARCHAR) AS label, total_sales AS measure FROM $daily_sales
UNION ALL SELECT 'commission_by_product', product_name, total_commission FROM $commission_by_product
UNION ALL SELECT 'completed_orders_by_city', city, total_orders FROM $completed_orders_by_city
UNION ALL SELECT 'high_return_products', product_id, return_rate FROM $high_return_products
UNION ALL SELECT 'below_average_sellers', shop_name, total_sales FROM $below_average_sellers
