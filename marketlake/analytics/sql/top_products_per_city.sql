SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY sales DESC, product_id) AS INTEGER) AS sales_rank,
    product_id, product_name, CAST(sales AS DOUBLE) AS total_sales
FROM (
    SELECT city, product_id, product_name, coalesce(sum(line_total), 0) AS sales
    FROM $completed_items
    JOIN $silver_products USING (product_id)
    JOIN $silver_customers USING (customer_id)
    GROUP BY ALL
)
QUALIFY sales_rank <= 5
