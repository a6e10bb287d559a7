SELECT seller_type, category, count(*) AS item_count, count(DISTINCT customer_id) AS buyers,
    CAST(coalesce(sum(line_total), 0) AS DOUBLE) AS total_sales
FROM $items_with_seller
JOIN $silver_customers USING (customer_id)
WHERE item_status = 'Completed'
GROUP BY seller_type, category
