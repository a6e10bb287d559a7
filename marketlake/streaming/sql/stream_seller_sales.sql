SELECT seller_id, shop_name, count(*) AS item_count,
    CAST(coalesce(sum(line_total) FILTER (item_status = 'Completed'), 0) AS DOUBLE) AS completed_sales,
    CAST(coalesce(sum(line_total) FILTER (item_status = 'Refunded'), 0) AS DOUBLE) AS refunded_sales
FROM $current_items
JOIN $silver_products USING (product_id)
JOIN $silver_sellers USING (seller_id)
GROUP BY seller_id, shop_name
