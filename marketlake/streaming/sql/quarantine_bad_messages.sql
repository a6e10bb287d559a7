SELECT msg_offset,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'not_json_object'
        WHEN list_count(json_extract_string(body, [
            'order_item_id', 'order_id', 'quantity', 'unit_price', 'unit_price_after_discount', 'line_total',
            'discount_percent', 'commission_amount', 'maintenance_amount', 'shipping_fee_item', 'is_campaign',
            'product_campaign_id'
        ])) > list_count([
            order_item_id, order_id, quantity, unit_price, unit_price_after_discount, line_total,
            discount_percent, commission_amount, maintenance_amount, shipping_fee_item, CAST(is_campaign AS INTEGER),
            product_campaign_id
        ]) THEN 'mistyped_field'
        WHEN coalesce(order_id, 0) = 0 OR coalesce(order_item_id, 0) = 0 THEN 'missing_id'
        WHEN json_extract_string(body, 'order_date') <> '' AND order_date IS NULL THEN 'bad_date'
    END AS reason,
    payload
FROM $timed_messages
WHERE reason IS NOT NULL
