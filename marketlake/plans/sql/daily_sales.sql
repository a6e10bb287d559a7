SELECT order_date, CAST(sum(CAST(line_total AS DECIMAL(19, 2)) + shipping_fee_item) AS DOUBLE) AS total_sales
FROM $silver_order_items
GROUP BY order_date
