-- Numbers and flags are cast from their JSON text, quotes included, so that one of the wrong type gives null.
SELECT msg_offset,
    try_cast(regexp_extract(json_extract(body, 'order_item_id'), '^-?\d+\z') AS BIGINT) AS order_item_id,
    try_cast(regexp_extract(json_extract(body, 'order_id'), '^-?\d+\z') AS BIGINT) AS order_id,
    json_extract_string(body, 'product_id') AS product_id,
    try_cast(regexp_extract(json_extract(body, 'quantity'), '^-?\d+\z') AS INTEGER) AS quantity,
    try_cast(CAST(json_extract(body, 'unit_price') AS VARCHAR) AS DOUBLE) AS unit_price,
    try_cast(CAST(json_extract(body, 'unit_price_after_discount') AS VARCHAR) AS DOUBLE) AS unit_price_after_discount,
    try_cast(CAST(json_extract(body, 'line_total') AS VARCHAR) AS DOUBLE) AS line_total,
    try_cast(CAST(json_extract(body, 'discount_percent') AS VARCHAR) AS DOUBLE) AS discount_percent,
    try_cast(CAST(json_extract(body, 'commission_amount') AS VARCHAR) AS DOUBLE) AS commission_amount,
    try_cast(CAST(json_extract(body, 'maintenance_amount') AS VARCHAR) AS DOUBLE) AS maintenance_amount,
    try_cast(CAST(json_extract(body, 'shipping_fee_item') AS VARCHAR) AS DOUBLE) AS shipping_fee_item,
    json_extract_string(body, 'estimated_delivery_start') AS estimated_delivery_start,
    json_extract_string(body, 'estimated_delivery_end') AS estimated_delivery_end,
    json_extract_string(body, 'item_status') AS item_status,
    try_cast(regexp_extract(json_extract(body, 'is_campaign'), '^(true|false)\z') AS BOOLEAN) AS is_campaign,
    try_cast(CAST(json_extract(body, 'product_campaign_id') AS VARCHAR) AS DOUBLE) AS product_campaign_id,
    json_extract_string(body, 'customer_id') AS customer_id,
    try_cast(regexp_extract(json_extract_string(body, 'order_date'), '^\d{4}-\d\d-\d\d\z') AS DATE) AS order_date
FROM $message_objects
