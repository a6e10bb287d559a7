WITH arrivals AS (
    SELECT *, CAST(make_timestamp(epoch_us(append_time)) AS DATE) AS append_date,
        epoch_ms(append_time) // 60000
            - lag(epoch_ms(append_time) // 60000) OVER (PARTITION BY msg_partition ORDER BY append_time) - 1 AS silence
    FROM $timed_records
)
SELECT append_date, msg_partition, count(*) AS records,
    count(*) FILTER (NOT wrong_clock AND delay_seconds >= 60) AS delayed_records,
    count(*) FILTER (wrong_clock) AS wrong_clock_records,
    max(delay_seconds) FILTER (NOT wrong_clock) AS longest_delay_seconds,
    greatest(max(silence), 0) AS longest_silence_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY append_date) AS share_of_day
FROM arrivals
GROUP BY append_date, msg_partition
