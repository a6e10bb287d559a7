WITH totals AS (
    SELECT product_id, product_name, sum(quantity) AS units,
        coalesce(sum(quantity) FILTER (item_status = 'Refunded'), 0) AS refunded_units,
        CAST(sum(commission_amount) AS DOUBLE) AS commission_lost,
        CAST(sum(commission_amount) FILTER (item_status = 'Refunded') AS DOUBLE) AS refunded_commission
    FROM $silver_order_items
    JOIN $silver_products USING (product_id)
    GROUP BY product_id, product_name
)
SELECT product_id, product_name, ((20000 * refunded_units + units) // nullif(2 * units, 0)) / 100 AS return_rate,
    commission_lost, refunded_commission
FROM totals
WHERE return_rate > 50
