SELECT product_id, count(*) AS items FROM $silver_order_items WHERE product_id <> '' GROUP BY product_id
