WITH habits AS (
    SELECT customer_id, CAST(max(max(order_date)) OVER () - max(order_date) AS INTEGER) AS recency_days,
        count(DISTINCT order_id) AS order_count, coalesce(sum(line_total), 0) AS exact_spend, count(*) OVER () AS n
    FROM $completed_items
    JOIN $silver_customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, recency_days, order_count, CAST(exact_spend AS DOUBLE) AS spend,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY exact_spend) - 1) // n AS INTEGER) AS spend_score
FROM habits
