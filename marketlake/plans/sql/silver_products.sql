SELECT product_id, product_name, category, seller_id
FROM products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name DESC, category DESC, seller_id DESC) = 1
