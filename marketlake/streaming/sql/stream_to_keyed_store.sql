SELECT *
FROM $land_item_stream
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY order_id, order_item_id)
