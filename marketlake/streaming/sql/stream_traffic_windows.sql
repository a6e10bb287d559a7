SELECT make_timestamp((epoch_us(msg_time) // 900000000 - quarters_back) * 900000000) AS window_start,
    count(*) AS messages,
    count(*) FILTER (order_id IS NULL OR order_item_id IS NULL) AS unusable,
    count(*) FILTER (order_date < CAST(make_timestamp(epoch_us(msg_time)) AS DATE)) AS late_items,
    CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM $timed_messages)
GROUP BY window_start
