SELECT * EXCLUDE (msg_offset) REPLACE (CAST(order_date AS VARCHAR) AS order_date)
FROM $land_item_stream landed
WHERE landed.order_date > coalesce($last_stored_day, DATE '-infinity') OR NOT EXISTS (SELECT 1 FROM order_items)
