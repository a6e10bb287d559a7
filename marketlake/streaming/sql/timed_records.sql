SELECT *, (epoch_us(append_time) - epoch_us(msg_time)) / 1e6 AS delay_seconds,
    delay_seconds NOT BETWEEN 0 AND 180 * 86400 AS wrong_clock
FROM topic_records
