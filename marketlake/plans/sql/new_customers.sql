SELECT * FROM customers_later offered
WHERE NOT EXISTS (SELECT 1 FROM customers WHERE customer_id IS NOT DISTINCT FROM offered.customer_id)
