SELECT *
FROM (
    SELECT order_item_id, unnest([
        CASE WHEN coalesce(customer_id, '') = '' THEN 'missing_customer' END,
        CASE WHEN order_date IS NULL THEN 'missing_date' END,
        CASE WHEN line_total IS NULL OR shipping_fee_item IS NULL THEN 'missing_amount' END,
        CASE WHEN coalesce(item_status, '') NOT IN ('Completed', 'Cancelled', 'Refunded') THEN 'unknown_status' END,
        CASE WHEN quantity < 1 THEN 'bad_quantity' END,
        CASE WHEN discount_percent NOT BETWEEN 0 AND 100 THEN 'bad_discount' END,
        CASE
            WHEN abs(line_total - quantity * CAST(unit_price_after_discount AS DECIMAL(38, 2)))
                > 0.01 * abs(CAST(quantity AS BIGINT))
            THEN 'total_mismatch'
        END,
        CASE WHEN estimated_delivery_end < estimated_delivery_start THEN 'reversed_delivery' END
    ]) AS rule_name
    FROM $silver_order_items
)
WHERE rule_name IS NOT NULL
