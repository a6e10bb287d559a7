SELECT seller_id, order_date, CAST(sales AS DOUBLE) AS day_sales,
    CAST(sum(sales) OVER (selling_days RANGE INTERVAL 6 DAYS PRECEDING) AS DOUBLE) AS week_sales,
    CAST(sum(sales) OVER selling_days AS DOUBLE) AS running_sales
FROM (
    SELECT seller_id, order_date, coalesce(sum(line_total), 0) AS sales
    FROM $items_with_seller
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW selling_days AS (PARTITION BY seller_id ORDER BY order_date)
