SELECT order_date, count(*) AS item_count,
    CAST(sum(CAST(line_total AS DECIMAL(19, 2)) + shipping_fee_item) AS DOUBLE) AS total_sales
FROM $current_items
GROUP BY order_date
