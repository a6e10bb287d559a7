"""Event-time window aggregations based on message send time."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.dates import utc_day
from marketlake.functions.items import gross_amount, is_completed
from marketlake.functions.money import decimals_as_doubles, total
from marketlake.operators.joins import lookup
from marketlake.operators.ranking import with_running_totals
from marketlake.sources.versioned import BatchLog, KeyedTable
from marketlake.streaming.consumer import Consumer
from marketlake.streaming.landing import first_seen_per_key
from marketlake.streaming.messages import ID_FIELDS, decode, is_valid_id, silver_items
from marketlake.workspace import computed, scratch

SECONDS_PER_HOUR = 3_600

# Number of consecutive sales required to advance the watermark, so one bad timestamp cannot close a window.
WATERMARK_QUORUM = 3


@dataclass(frozen=True)
class TrafficWindows:
    """Tracks topic volume, invalid messages and late items in one-hour windows that slide every 15 minutes.

    Windows never close. State grows by fewer than 100 small rows per day, so late messages need not be dropped.
    """

    path: str

    @property
    def table(self) -> KeyedTable:
        count_columns = dict.fromkeys(
            ("messages", "unusable", "late_items", "payload_bytes"), "bigint"
        )
        return KeyedTable(
            self.path, {"window_start": "timestamp", **count_columns}, ["window_start"]
        )

    def start(self, messages: DataFrame, consumer: Consumer) -> StreamingQuery:
        items = decode(
            messages,
            (*ID_FIELDS, "order_date"),
            keep=("msg_time", length("payload").alias("size")),
        )
        windows = items.groupBy(window("msg_time", "1 hour", "15 minutes")).agg(
            count("*").alias("messages"),
            count_if(col("order_id").isNull() | col("order_item_id").isNull()).alias(
                "unusable"
            ),
            count_if(col("order_date") < utc_day(col("msg_time"))).alias("late_items"),
            total("size").alias("payload_bytes"),
        )
        return consumer.each_update(
            windows.withColumn("window_start", col("window.start")), self.table.upsert
        )


@dataclass(frozen=True)
class FinalHourlySales:
    """Publishes each UTC hour's sales once and never revises them.

    A sale's event time is the send time of the item's first Completed message; redeliveries are deduplicated. An hour
    is published once a custom watermark, which advances in offset order and lags event time by ``wait``, reaches its
    end. Each sale is compared with the watermark at its own offset, so results are independent of batch boundaries.
    Sales for an already published hour are written to ``late``; a standard watermark would silently drop them.
    """

    folder: str
    wait: datetime.timedelta = datetime.timedelta(hours=2)

    @property
    def table(self) -> BatchLog:
        columns = {
            "hour_start": "timestamp",
            "item_count": "bigint",
            "total_sales": "double",
        }
        return BatchLog(f"{self.folder}/final", columns)

    @property
    def late(self) -> BatchLog:
        message_columns = {"msg_offset": "bigint", "msg_time": "timestamp"}
        columns = {
            "order_item_id": "bigint",
            **message_columns,
            "amount": "decimal(19,2)",
        }
        return BatchLog(f"{self.folder}/late", columns)

    @property
    def _open_hours(self) -> BatchLog:
        """Running sales totals for the hours that were open at the start of each batch."""
        columns = {
            "hour": "bigint",
            "item_count": "bigint",
            "total_sales": "decimal(38,2)",
        }
        return BatchLog(f"{self.folder}/open", columns)

    @property
    def _clock(self) -> BatchLog:
        """Watermark state at the end of each batch: the latest sales by offset and the earliest open hour."""
        return BatchLog(
            f"{self.folder}/clock",
            {"msg_offset": "bigint", "sent": "bigint", "open_from": "bigint"},
        )

    def with_late_sales(self, spark: SparkSession) -> DataFrame:
        """Return the published hourly totals joined with the count and amount of late sales per hour."""
        late = self.late.read(spark).groupBy(
            _hour_start(_hour(unix_seconds("msg_time")))
        )
        late = late.agg(
            count("*").alias("late_items"), total("amount").alias("late_sales")
        )
        return (
            self.table.read(spark)
            .join(decimals_as_doubles(late), "hour_start", "full")
            .fillna(0)
        )

    def start(self, messages: DataFrame, consumer: Consumer) -> StreamingQuery:
        items = silver_items(
            messages,
            ("item_status", "line_total", "shipping_fee_item"),
            ("msg_offset", "msg_time"),
        )
        completed = items.filter(is_completed() & is_valid_id(col("order_item_id")))
        first_sale = F.min(
            struct("msg_offset", "msg_time", gross_amount().alias("amount"))
        ).alias("sale")
        sales = first_seen_per_key(completed, ["order_item_id"], first_sale).select(
            "order_item_id", "sale.*"
        )
        return consumer.each_update(sales, self.apply)

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        spark, hour = sales.sparkSession, col("hour")
        sales = sales.withColumn("sent", unix_seconds("msg_time")).withColumn(
            "hour", _hour(col("sent"))
        )
        prev_state = self._clock.batch(spark, batch_id - 1)
        prev_watermark = lit(prev_state.agg(F.max("open_from")).first()[0]).cast(
            "bigint"
        )
        event_times = prev_state.drop("open_from").union(
            sales.select("msg_offset", "sent")
        )

        with scratch(spark), computed(
            self._clock_moves(event_times)
        ) as watermark_advances:
            watermark = greatest(
                prev_watermark, lit(watermark_advances.agg(F.max("hour")).first()[0])
            )
            later_hours = Window.orderBy(hour.desc()).rangeBetween(
                Window.unboundedPreceding, -1
            )
            all_hours = (
                sales.select(hour).distinct().join(watermark_advances, "hour", "full")
            )
            closing_offsets = all_hours.select(
                hour, F.min("moved_at").over(later_hours).alias("closed_at")
            )
            with computed(closing_offsets):
                joined = lookup(sales, closing_offsets, "hour")
                is_late = coalesce(
                    (hour < prev_watermark) | (col("closed_at") < col("msg_offset")),
                    lit(False),
                )
                self.late.append(joined.filter(is_late), batch_id)
                open_hours = self._open_hours.batch(spark, batch_id - 1).filter(
                    hour >= coalesce(prev_watermark, hour)
                )
                per_hour = open_hours.union(
                    joined.filter(~is_late).select(hour, lit(1), "amount")
                ).groupBy(hour)
                sums = [
                    total(name).alias(name) for name in ("item_count", "total_sales")
                ]
                self._open_hours.append(per_hour.agg(*sums), batch_id)

        latest = event_times.orderBy(desc("msg_offset")).limit(WATERMARK_QUORUM - 1)
        self._clock.append(latest.withColumn("open_from", watermark), batch_id)
        closed_hours = self._open_hours.batch(spark, batch_id).filter(hour < watermark)
        self.table.append(
            decimals_as_doubles(closed_hours.select("*", _hour_start(hour))), batch_id
        )

    def _clock_moves(self, event_times: DataFrame) -> DataFrame:
        """Return each watermark ``hour`` with the first offset at which a quorum of consecutive sales reaches it."""
        row_number = col("turn")
        numbered = with_running_totals(event_times, ["msg_offset"], {"turn": lit(1)})
        runs = numbered.withColumn(
            "run", explode(sequence(row_number, row_number + WATERMARK_QUORUM - 1))
        ).groupBy("run")
        stats = runs.agg(
            count("*").alias("sales"),
            F.min("sent").alias("sent"),
            F.max("msg_offset").alias("last"),
        )
        hour = _hour(col("sent") - self.wait.total_seconds()).alias("hour")
        return (
            stats.filter(col("sales") == WATERMARK_QUORUM)
            .groupBy(hour)
            .agg(F.min("last").alias("moved_at"))
        )


def _hour(seconds: Column) -> Column:
    return floor(seconds / SECONDS_PER_HOUR)


def _hour_start(hour: Column) -> Column:
    return timestamp_seconds(hour * SECONDS_PER_HOUR).alias("hour_start")
