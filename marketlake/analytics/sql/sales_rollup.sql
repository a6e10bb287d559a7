SELECT CAST(3 - grouping(order_month) - grouping(category) - grouping(city) AS INTEGER) AS depth,
    order_month, category, city, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    CAST(coalesce(sum(line_total), 0) AS DOUBLE) AS total_sales
FROM $completed_items
LEFT JOIN $silver_products USING (product_id)
LEFT JOIN $silver_customers USING (customer_id)
GROUP BY ROLLUP (order_month, category, city)
HAVING item_count > 0
