WITH extracts AS (
    SELECT 'order_items' AS source_table, * FROM order_items
    UNION ALL BY NAME
    SELECT 'order_items_later' AS source_table, * FROM order_items_later
)
SELECT * REPLACE (
    CAST(product_campaign_id AS DOUBLE) AS product_campaign_id,
    try_cast(regexp_extract(order_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE) AS order_date
)
FROM extracts
UNION ALL BY NAME
SELECT 'item_messages' AS source_table, * EXCLUDE (msg_offset) FROM $land_item_stream
