WITH lines AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM $basket_lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM lines) / (a.orders * b.orders) AS lift
FROM lines a
JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
