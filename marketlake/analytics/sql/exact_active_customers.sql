WITH visits AS (SELECT DISTINCT order_date AS day, customer_id FROM $silver_order_items WHERE customer_id <> '')
SELECT order_date,
    count(DISTINCT customer_id) FILTER (day = order_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (day > order_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT day AS order_date FROM visits)
JOIN visits ON day BETWEEN order_date - 29 AND order_date
GROUP BY order_date
