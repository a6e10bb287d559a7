WITH daily AS (
    SELECT product_id, order_date, max(unit_price) AS price
    FROM $silver_order_items
    WHERE product_id <> '' AND order_date IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
        - row_number() OVER (PARTITION BY product_id, price ORDER BY order_date) AS run
    FROM daily
)
SELECT product_id, min(order_date) AS first_day, max(order_date) AS last_day, price AS unit_price,
    count(*) AS selling_days
FROM runs
GROUP BY product_id, price, run
