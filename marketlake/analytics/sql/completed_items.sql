SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month
FROM $silver_order_items
WHERE item_status = 'Completed'
