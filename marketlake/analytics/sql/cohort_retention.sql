WITH members AS (
    SELECT customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM $silver_customers
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM members
JOIN $completed_items USING (customer_id)
WHERE order_month >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
