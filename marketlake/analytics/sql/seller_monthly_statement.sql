SELECT seller_id, order_month, CAST(COLUMNS(* EXCLUDE (seller_id, order_month)) AS DOUBLE)
FROM (
    SELECT seller_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        coalesce(sum(line_total) FILTER (item_status = 'Completed'), 0) AS completed_sales,
        coalesce(sum(line_total) FILTER (item_status = 'Refunded'), 0) AS refunded_sales,
        coalesce(sum(commission_amount) FILTER (item_status = 'Completed'), 0) AS commission,
        coalesce(sum(maintenance_amount) FILTER (item_status = 'Completed'), 0) AS maintenance,
        completed_sales - commission - maintenance AS net_amount
    FROM $items_with_seller
    WHERE item_status IN ('Completed', 'Refunded')
    GROUP BY seller_id, order_month
)
