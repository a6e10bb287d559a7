-- Cleaning keeps one row per id, so an upsert is stated by hiding the raw rows whose id an increment brings.
WITH later_items AS (SELECT * FROM order_items_later WHERE order_id IS NOT NULL),
items_1 AS (FROM later_items UNION ALL FROM order_items ANTI JOIN later_items USING (order_item_id)),
customers_1 AS (FROM customers_later UNION ALL FROM customers ANTI JOIN customers_later USING (customer_id)),
products_2 AS (FROM $read_products_csv UNION ALL FROM products ANTI JOIN $read_products_csv USING (product_id)),
sellers_2 AS (FROM $read_sellers_csv UNION ALL FROM sellers ANTI JOIN $read_sellers_csv USING (seller_id)),
sent_items AS (
    SELECT * EXCLUDE (msg_offset) REPLACE (CAST(order_date AS VARCHAR) AS order_date)
    FROM $land_item_stream
    WHERE order_id IS NOT NULL
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY order_item_id)
),
items_3 AS (FROM sent_items UNION ALL FROM items_1 ANTI JOIN sent_items USING (order_item_id))
SELECT 0 AS run_no, * FROM $gold_overview
UNION ALL (
    WITH order_items AS (FROM items_1), customers AS (FROM customers_1)
    SELECT 1, * FROM $gold_overview
)
UNION ALL (
    WITH order_items AS (FROM items_1), customers AS (FROM customers_1),
        products AS (FROM products_2), sellers AS (FROM sellers_2)
    SELECT 2, * FROM $gold_overview
)
UNION ALL (
    WITH order_items AS (FROM items_3), customers AS (FROM customers_1),
        products AS (FROM products_2), sellers AS (FROM sellers_2)
    SELECT 3, * FROM $gold_overview
)
