-- The records take the place of the single-partition topic, with an offset that follows their time.
WITH item_messages AS (
    SELECT (epoch_ms(if(wrong_clock, append_time, msg_time)) - epoch_ms(TIMESTAMP '2020-01-01')) * 16384 * 512
            + msg_offset % 16384 * 512 + msg_partition AS msg_offset,
        payload
    FROM $timed_records
)
SELECT * FROM $stream_to_keyed_store
