SELECT * FROM order_items_later offered
WHERE NOT EXISTS (SELECT 1 FROM order_items WHERE order_item_id IS NOT DISTINCT FROM offered.order_item_id)
