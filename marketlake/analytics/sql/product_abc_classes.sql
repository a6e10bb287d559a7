WITH selling AS (
    SELECT product_id, sum(line_total) AS sales
    FROM $completed_items
    JOIN $silver_products USING (product_id)
    GROUP BY product_id
    HAVING sales > 0
),
ranked AS (
    SELECT *, row_number() OVER by_sales AS sales_rank, sum(sales) OVER by_sales AS running, sum(sales) OVER () AS whole
    FROM selling
    WINDOW by_sales AS (ORDER BY sales DESC, product_id)
)
SELECT product_id, CAST(sales AS DOUBLE) AS total_sales, sales_rank,
    CAST(running AS DOUBLE) / CAST(whole AS DOUBLE) AS cumulative_share,
    CASE WHEN running - sales < 0.8 * whole THEN 'A' WHEN running - sales < 0.95 * whole THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
