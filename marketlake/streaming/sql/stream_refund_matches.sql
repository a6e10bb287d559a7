WITH events AS (SELECT *, epoch_us(msg_time) AS sent FROM $timed_messages WHERE order_item_id <> 0)
SELECT sale.msg_offset AS sale_offset, refund.msg_offset AS refund_offset, order_item_id,
    (refund.sent - sale.sent) / 3600000000 AS hours_to_refund, refund.line_total AS refunded_total
FROM events sale
JOIN events refund USING (order_item_id)
WHERE sale.item_status = 'Completed' AND refund.item_status = 'Refunded'
    AND refund.sent - sale.sent BETWEEN 1 AND 336 * 3600000000
