SELECT order_date, count(*) AS messages, count(DISTINCT order_item_id) AS distinct_items,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM $land_item_stream
GROUP BY order_date
