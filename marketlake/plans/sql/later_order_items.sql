WITH order_items AS (SELECT * FROM order_items_later)
SELECT * FROM $silver_order_items
