(WITH profiled AS (SELECT * EXCLUDE (msg_offset) FROM $land_item_stream)
    SELECT 'order_items' AS entity, * FROM $column_profile)
UNION ALL (WITH profiled AS (SELECT * FROM customers_later) SELECT 'customers', * FROM $column_profile)
UNION ALL (WITH profiled AS $read_products_csv SELECT 'products', * FROM $column_profile)
UNION ALL (WITH profiled AS $read_sellers_csv SELECT 'sellers', * FROM $column_profile)
