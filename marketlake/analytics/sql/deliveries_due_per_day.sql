WITH windows AS (
    SELECT city, estimated_delivery_start AS first_day, estimated_delivery_end - estimated_delivery_start + 1 AS days
    FROM $silver_order_items
    JOIN $silver_customers USING (customer_id)
    WHERE item_status IS DISTINCT FROM 'Cancelled'
)
SELECT city, due_date, count(*) AS items_due, fsum(1 / days) AS expected_items
FROM (SELECT city, days, first_day + CAST(unnest(range(days)) AS INTEGER) AS due_date FROM windows)
GROUP BY city, due_date
