WITH order_items AS (
    SELECT * EXCLUDE (msg_offset) REPLACE (CAST(order_date AS VARCHAR) AS order_date) FROM $land_item_stream
),
customers AS (SELECT * FROM customers_later),
products AS $read_products_csv,
sellers AS $read_sellers_csv
SELECT * FROM $gold_overview
