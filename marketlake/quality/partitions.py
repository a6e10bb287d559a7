"""Load distribution and latency metrics for topic partitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from marketlake.functions.dates import utc_day
from marketlake.sources.topics import delay_seconds, has_clock_skew

DELAY_THRESHOLD_SECONDS = 60


def daily_health(
    records: DataFrame, delay_threshold_seconds: float = DELAY_THRESHOLD_SECONDS
) -> DataFrame:
    """Return health metrics per UTC arrival date for each partition that received records on that date.

    Records with clock skew are counted separately and excluded from delay metrics. An idle gap is a run of clock
    minutes with no records, attributed to the day on which it ends. Records are pre-aggregated by minute, so the
    sort for each partition is bounded by the time range rather than the record volume.
    """
    delay = when(~has_clock_skew(), delay_seconds())
    minute = col("minute")
    minute_stats = records.groupBy(
        "msg_partition", floor(unix_seconds("append_time") / 60).alias("minute")
    ).agg(
        count("*").alias("records"),
        count_if(delay >= delay_threshold_seconds).alias("delayed_records"),
        count_if(has_clock_skew()).alias("wrong_clock_records"),
        F.max(delay).alias("delay"),
    )
    idle_minutes = (
        minute
        - lag(minute).over(Window.partitionBy("msg_partition").orderBy(minute))
        - 1
    )
    daily_stats = (
        minute_stats.withColumn("silence", coalesce(idle_minutes, lit(0)))
        .groupBy(
            utc_day(timestamp_seconds(60 * minute)).alias("append_date"),
            "msg_partition",
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("records", "delayed_records", "wrong_clock_records")
            ),
            F.max("delay").alias("longest_delay_seconds"),
            F.max("silence").alias("longest_silence_minutes"),
        )
    )
    return daily_stats.withColumn(
        "share_of_day",
        col("records") / F.sum("records").over(Window.partitionBy("append_date")),
    )
