SELECT *, 'increment' AS origin FROM $later_order_items
UNION ALL
SELECT *, 'base' FROM $silver_order_items ANTI JOIN $later_order_items USING (order_item_id)
