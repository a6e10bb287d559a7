SELECT * FROM $read_products_csv offered
WHERE NOT EXISTS (SELECT 1 FROM products WHERE product_id IS NOT DISTINCT FROM offered.product_id)
