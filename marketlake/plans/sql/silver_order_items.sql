WITH typed AS (
    SELECT * EXCLUDE (is_campaign, product_campaign_id) REPLACE (
        try_cast(CAST(unit_price AS VARCHAR) AS DECIMAL(18, 2)) AS unit_price,
        try_cast(CAST(unit_price_after_discount AS VARCHAR) AS DECIMAL(18, 2)) AS unit_price_after_discount,
        try_cast(CAST(line_total AS VARCHAR) AS DECIMAL(18, 2)) AS line_total,
        try_cast(CAST(commission_amount AS VARCHAR) AS DECIMAL(18, 2)) AS commission_amount,
        try_cast(CAST(maintenance_amount AS VARCHAR) AS DECIMAL(18, 2)) AS maintenance_amount,
        try_cast(CAST(shipping_fee_item AS VARCHAR) AS DECIMAL(18, 2)) AS shipping_fee_item,
        try_cast(regexp_extract(estimated_delivery_start, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE)
            AS estimated_delivery_start,
        try_cast(regexp_extract(estimated_delivery_end, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE)
            AS estimated_delivery_end,
        try_cast(regexp_extract(order_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE) AS order_date
    )
    FROM order_items
    WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL
)
SELECT *
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY order_id DESC, product_id DESC, quantity DESC, unit_price DESC, unit_price_after_discount DESC,
        line_total DESC, discount_percent DESC, commission_amount DESC, maintenance_amount DESC,
        shipping_fee_item DESC, estimated_delivery_start DESC, estimated_delivery_end DESC, item_status DESC,
        customer_id DESC, order_date DESC
) = 1
