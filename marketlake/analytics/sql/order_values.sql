SELECT min(order_month) AS order_month, CAST(coalesce(sum(line_total), 0) AS DOUBLE) AS order_value
FROM $completed_items
WHERE order_date IS NOT NULL
GROUP BY order_id
