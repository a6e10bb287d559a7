SELECT refreshed.order_date, refreshed.total_sales, previous.total_sales AS previous_sales
FROM (
    SELECT order_date, CAST(sum(CAST(line_total AS DECIMAL(19, 2)) + shipping_fee_item) AS DOUBLE) AS total_sales
    FROM $merge_order_items
    GROUP BY order_date
) refreshed
LEFT JOIN $daily_sales previous ON refreshed.order_date IS NOT DISTINCT FROM previous.order_date
