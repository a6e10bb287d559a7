SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, order_date) AS INTEGER) AS sales_rank, *
FROM $daily_sales
WHERE order_date IS NOT NULL AND total_sales IS NOT NULL
QUALIFY sales_rank <= 10
