SELECT DISTINCT order_id, product_id FROM $completed_items WHERE product_id <> ''
