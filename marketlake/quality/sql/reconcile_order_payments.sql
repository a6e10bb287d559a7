WITH due AS (
    SELECT order_id, coalesce(sum(line_total), 0) + coalesce(sum(shipping_fee_item), 0) AS amount
    FROM $silver_order_items
    GROUP BY order_id
),
paid AS (
    SELECT order_id, max(try_cast(CAST(amount_paid AS VARCHAR) AS DECIMAL(18, 2))) AS amount
    FROM order_headers
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id,
    CASE
        WHEN paid.order_id IS NULL THEN 'no_header'
        WHEN due.order_id IS NULL THEN 'no_items'
        WHEN paid.amount IS NULL OR abs(paid.amount - due.amount) >= 0.01 THEN 'amount_differs'
    END AS finding,
    CAST(due.amount AS DOUBLE) AS items_total, CAST(paid.amount AS DOUBLE) AS amount_paid
FROM due
FULL JOIN paid USING (order_id)
WHERE finding IS NOT NULL
