SELECT order_item_id,
    CASE
        WHEN stored.order_id IS NULL THEN 'missing_in_database'
        WHEN streamed.order_id IS NULL THEN
            CASE
                WHEN stored.order_date
                    >= (SELECT CAST(make_timestamp(min(epoch_us(msg_time))) AS DATE) FROM item_messages)
                THEN 'missing_in_stream'
            END
        WHEN stored.item_status IS DISTINCT FROM streamed.item_status
            OR stored.line_total IS DISTINCT FROM streamed.line_total THEN 'differs'
    END AS finding,
    stored.item_status AS database_status, streamed.item_status AS stream_status,
    stored.line_total AS database_total, streamed.line_total AS stream_total
FROM $merge_order_items stored
FULL JOIN $current_items streamed USING (order_item_id)
WHERE finding IS NOT NULL
