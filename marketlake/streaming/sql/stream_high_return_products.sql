SELECT *, ((20000 * refunded_units + units) // nullif(2 * units, 0)) / 100 AS return_rate
FROM (
    SELECT product_id, product_name, CAST(sum(quantity) AS BIGINT) AS units,
        CAST(coalesce(sum(quantity) FILTER (item_status = 'Refunded'), 0) AS BIGINT) AS refunded_units
    FROM $current_items
    JOIN $silver_products USING (product_id)
    GROUP BY product_id, product_name
)
WHERE return_rate > 50
