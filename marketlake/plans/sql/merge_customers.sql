SELECT *, 'increment' AS origin FROM $later_customers
UNION ALL
SELECT *, 'base' FROM $silver_customers ANTI JOIN $later_customers USING (customer_id)
