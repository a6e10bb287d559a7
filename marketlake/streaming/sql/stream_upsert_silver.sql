WITH streamed AS $current_items
SELECT * FROM streamed
UNION ALL
SELECT *, NULL FROM $silver_order_items ANTI JOIN streamed USING (order_item_id)
