WITH items AS $silver_order_items,
listings AS $silver_products,
orphans AS (
    SELECT 'item_product' AS link, product_id AS missing_id, line_total AS sales
    FROM items ANTI JOIN listings USING (product_id)
    UNION ALL
    SELECT 'item_customer', customer_id, line_total FROM items ANTI JOIN $silver_customers USING (customer_id)
    UNION ALL
    SELECT 'product_seller', seller_id, (SELECT sum(line_total) FROM items WHERE product_id = listings.product_id)
    FROM listings ANTI JOIN $silver_sellers USING (seller_id)
)
SELECT link, missing_id, count(*) AS referring_rows, CAST(coalesce(sum(sales), 0) AS DOUBLE) AS sales_affected
FROM orphans
GROUP BY link, missing_id
