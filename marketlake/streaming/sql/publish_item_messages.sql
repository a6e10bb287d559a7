WITH records AS (
    SELECT fields,
        [regexp_extract(coalesce(field, '0'), '^ *([+-]?\d+) *\z', 1) FOR field IN fields] AS integers,
        [regexp_extract(coalesce(field, '0'), '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *\z', 1) FOR field IN fields]
            AS numbers
    FROM (SELECT list_resize(fields, 18) AS fields FROM $csv_records WHERE entity = 'order_items' AND line_no <> 1)
),
typed AS (
    SELECT try_cast(integers[1] AS BIGINT) AS order_item_id,
        try_cast(integers[2] AS BIGINT) AS order_id,
        coalesce(fields[3], '') AS product_id,
        try_cast(integers[4] AS INTEGER) AS quantity,
        try_cast(numbers[5] AS DOUBLE) AS unit_price,
        try_cast(numbers[6] AS DOUBLE) AS unit_price_after_discount,
        try_cast(numbers[7] AS DOUBLE) AS line_total,
        try_cast(numbers[8] AS DOUBLE) AS discount_percent,
        try_cast(numbers[9] AS DOUBLE) AS commission_amount,
        try_cast(numbers[10] AS DOUBLE) AS maintenance_amount,
        try_cast(numbers[11] AS DOUBLE) AS shipping_fee_item,
        coalesce(fields[12], '') AS estimated_delivery_start,
        coalesce(fields[13], '') AS estimated_delivery_end,
        coalesce(fields[14], '') AS item_status,
        try_cast(integers[15] AS BIGINT) <> 0 AS is_campaign,
        try_cast(numbers[16] AS DOUBLE) AS product_campaign_id,
        coalesce(fields[17], '') AS customer_id,
        coalesce(fields[18], '') AS order_date
    FROM records
)
SELECT *
FROM typed
WHERE COLUMNS(*) IS NOT NULL AND isfinite(COLUMNS('price|total|percent|amount|fee|campaign_id'))
