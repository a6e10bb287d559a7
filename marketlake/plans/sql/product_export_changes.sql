WITH earlier AS $silver_products,
later AS (WITH products AS $read_products_csv SELECT * FROM $silver_products)
SELECT product_id,
    CASE WHEN product_id IN (SELECT product_id FROM earlier) THEN 'update' ELSE 'insert' END AS change_type,
    product_name, category, seller_id
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT product_id, 'delete', product_name, category, seller_id FROM earlier ANTI JOIN later USING (product_id)
