SELECT DISTINCT * EXCLUDE (msg_offset)
FROM $land_item_stream
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
