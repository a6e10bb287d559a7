WITH grown AS (SELECT * FROM order_items UNION ALL $reload_last_day)
SELECT * FROM (WITH order_items AS (SELECT * FROM grown) SELECT * FROM $silver_order_items)
