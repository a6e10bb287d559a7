WITH raw AS (
    SELECT 'order_items' AS entity, CAST(order_item_id AS VARCHAR) AS record_id, to_json(order_items) AS version
    FROM order_items
    UNION ALL SELECT 'customers', customer_id, to_json(customers) FROM customers
    UNION ALL SELECT 'products', product_id, to_json(products) FROM products
    UNION ALL SELECT 'sellers', seller_id, to_json(sellers) FROM sellers
),
conflicts AS (
    SELECT entity, record_id, count(*) AS row_count, count(DISTINCT version) AS version_count, list(version) AS versions
    FROM raw
    WHERE record_id IS NOT NULL
    GROUP BY entity, record_id
    HAVING version_count > 1
)
SELECT * EXCLUDE (versions),
    array_to_string([
        name FOR name IN json_keys(versions[1])
        IF list_unique([json_extract(version, name) FOR version IN versions]) > 1
    ], ',') AS differing_columns
FROM conflicts
