WITH events AS (
    SELECT customer_id, order_id, epoch_us(msg_time) AS sent FROM $timed_messages WHERE customer_id <> ''
),
paused AS (SELECT *, sent - lag(sent) OVER (PARTITION BY customer_id ORDER BY sent) AS pause FROM events),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY customer_id ORDER BY sent) AS session_number
    FROM paused
)
SELECT customer_id, make_timestamp(min(sent)) AS session_start, make_timestamp(max(sent)) AS session_end,
    count(*) AS messages, count(DISTINCT order_id) AS order_count
FROM numbered
GROUP BY customer_id, session_number
