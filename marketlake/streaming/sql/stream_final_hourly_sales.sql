WITH sales AS (
    SELECT msg_offset, epoch_us(msg_time) AS sent, CAST(floor(sent / 3600000000) AS BIGINT) * 3600000000 AS hour,
        try_cast(CAST(line_total AS VARCHAR) AS DECIMAL(18, 2))
            + try_cast(CAST(shipping_fee_item AS VARCHAR) AS DECIMAL(18, 2)) AS amount
    FROM $timed_messages
    WHERE item_status = 'Completed' AND order_item_id <> 0 AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY msg_offset) = 1
),
witnessed AS (
    SELECT *, CASE WHEN count(*) OVER three = 3 THEN min(sent) OVER three END AS agreed
    FROM sales
    WINDOW three AS (ORDER BY msg_offset ROWS 2 PRECEDING)
),
judged AS (
    SELECT *, coalesce(hour + 3 * 3600000000 <= max(agreed) OVER earlier, false) AS is_late
    FROM witnessed
    WINDOW earlier AS (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT make_timestamp(hour) AS hour_start,
    count(*) FILTER (NOT is_late) AS item_count,
    CAST(coalesce(sum(amount) FILTER (NOT is_late), 0) AS DOUBLE) AS total_sales,
    count(*) FILTER (is_late) AS late_items,
    CAST(coalesce(sum(amount) FILTER (is_late), 0) AS DOUBLE) AS late_sales
FROM judged
WHERE hour + 3 * 3600000000 <= (SELECT max(agreed) FROM witnessed)
GROUP BY hour
