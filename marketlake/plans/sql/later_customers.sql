WITH customers AS (SELECT * FROM customers_later)
SELECT * FROM $silver_customers
