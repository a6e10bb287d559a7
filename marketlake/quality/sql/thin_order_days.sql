WITH daily AS (
    SELECT order_date AS day, count(*) AS items FROM $silver_order_items WHERE order_date IS NOT NULL GROUP BY day
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(one.day), max(one.day), INTERVAL 1 DAY)) AS DATE) AS order_date
    FROM daily one JOIN daily other ON abs(one.day - other.day) BETWEEN 1 AND 7
),
nearest AS (
    SELECT order_date, day, items
    FROM calendar JOIN daily ON dayofweek(day) = dayofweek(order_date)
    QUALIFY row_number() OVER (PARTITION BY order_date, sign(day - order_date) ORDER BY abs(day - order_date)) <= 4
)
SELECT order_date, coalesce(max(items) FILTER (day = order_date), 0) AS item_count,
    median(items) FILTER (day <> order_date) AS usual_count
FROM nearest
GROUP BY order_date
HAVING item_count < usual_count * 0.6 AND item_count < usual_count - 3 * sqrt(usual_count)
