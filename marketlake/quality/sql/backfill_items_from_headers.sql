WITH offers AS (
    SELECT order_id, max(nullif(customer_id, '')) AS header_customer,
        max(try_cast(regexp_extract(order_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|\z)', 1) AS DATE)) AS header_date
    FROM order_headers
    GROUP BY order_id
),
gaps AS (
    SELECT *, coalesce(customer_id, '') = '' AND header_customer IS NOT NULL AS takes_customer,
        order_date IS NULL AND header_date IS NOT NULL AS takes_date
    FROM $silver_order_items
    LEFT JOIN offers USING (order_id)
)
SELECT order_item_id, order_id, if(takes_customer, header_customer, customer_id) AS customer_id,
    if(takes_date, header_date, order_date) AS order_date, takes_customer OR takes_date AS repaired
FROM gaps
