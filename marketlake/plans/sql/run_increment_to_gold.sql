WITH grown_items AS (SELECT * FROM order_items UNION ALL BY NAME $new_landed_items),
grown_customers AS (SELECT * FROM customers UNION ALL $new_customers),
grown_products AS (SELECT * FROM products UNION ALL $new_products),
grown_sellers AS (SELECT * FROM sellers UNION ALL $new_sellers)
SELECT *
FROM (
    WITH order_items AS (SELECT * FROM grown_items),
    customers AS (SELECT * FROM grown_customers),
    products AS (SELECT * FROM grown_products),
    sellers AS (SELECT * FROM grown_sellers)
    SELECT * FROM $gold_overview
)
