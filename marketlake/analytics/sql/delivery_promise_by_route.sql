SELECT seller_city, customer_city, len(promises) AS item_count, list_avg(promises) AS mean_days,
    promises[(item_count + 1) // 2] AS median_days, promises[(9 * item_count + 9) // 10] AS p90_days
FROM (
    SELECT item.city AS seller_city, customer.city AS customer_city,
        list_sort(list(CAST(estimated_delivery_end - order_date AS INTEGER))) AS promises
    FROM $items_with_seller item
    JOIN $silver_customers customer USING (customer_id)
    WHERE estimated_delivery_end >= order_date
    GROUP BY ALL
)
