SELECT seller_id, count(*) AS item_count, count(DISTINCT customer_id) AS buyers
FROM $items_with_seller
WHERE item_status = 'Completed' AND customer_id <> ''
GROUP BY seller_id
