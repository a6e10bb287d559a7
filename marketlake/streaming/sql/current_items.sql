-- Each item's latest message, typed as in silver.
WITH order_items AS (
    SELECT * EXCLUDE (msg_offset) REPLACE (CAST(order_date AS VARCHAR) AS order_date), msg_offset
    FROM $land_item_stream
    WHERE order_id IS NOT NULL
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY order_item_id)
)
SELECT * FROM $silver_order_items
