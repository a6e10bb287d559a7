WITH arrivals AS (
    SELECT CAST(CAST(make_timestamp(epoch_us(msg_time)) AS DATE) - order_date AS INTEGER) AS days_late
    FROM $timed_messages
    WHERE order_item_id <> 0 AND order_date IS NOT NULL
    QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY order_item_id)
)
SELECT days_late, count(*) AS items, sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS arrived_share
FROM arrivals
GROUP BY days_late
