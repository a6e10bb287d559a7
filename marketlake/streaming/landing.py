"""Jobs that append the decoded item stream to landing tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.money import total
from marketlake.schemas import ITEM_MESSAGE, LANDED_ITEM
from marketlake.sources.parquet import LandingTable
from marketlake.sources.versioned import BatchLog
from marketlake.streaming.consumer import Consumer
from marketlake.streaming.messages import ID_FIELDS, decode, decode_with_reason
from marketlake.workspace import computed


@dataclass(frozen=True)
class LandingJob:
    """Appends one decoded row per message to a landing table, optionally partitioned by order date.

    When partitioning, each batch is rebalanced by date, or every task would write a small file to each partition with
    late data. Unlike a plain repartition, this also splits the skewed current date, which dominates a live topic.
    """

    path: str
    by_date: bool = False

    @property
    def table(self) -> LandingTable:
        return LandingTable(self.path)

    def start(self, messages: DataFrame, consumer: Consumer) -> StreamingQuery:
        items = decode(messages)
        if self.by_date:
            return consumer.append_to(
                items.hint("rebalance", col("order_date")), self.path, ["order_date"]
            )
        return consumer.append_to(items, self.path)


def day_summary(landed: DataFrame) -> DataFrame:
    """Return the message count, distinct item count and offset range per order date."""
    return landed.groupBy("order_date").agg(
        count("*").alias("messages"),
        count_distinct("order_item_id").alias("distinct_items"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def status_summary(landed: DataFrame) -> DataFrame:
    """Count messages, distinct offsets and units per status. More messages than offsets indicates duplicate rows."""
    return landed.groupBy("item_status").agg(
        count("*").alias("messages"),
        count_distinct("msg_offset").alias("distinct_offsets"),
        total("quantity").alias("units"),
    )


def first_seen_per_key(stream: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """In update mode, emit each key only in the batch where it first appears, with ``aggs`` over its rows there.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily duplicated message
    does not overload one task. A key is new if its earliest and latest batch timestamps are equal.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped.groupBy(*keys)
        .agg(is_new.alias("_is_new"), *aggs)
        .filter("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class QuarantineJob:
    """Appends decoded valid messages to ``landed`` and quarantines invalid payloads in ``table``."""

    landing_path: str
    quarantine_path: str

    @property
    def landed(self) -> BatchLog:
        return BatchLog(self.landing_path, LANDED_ITEM)

    @property
    def table(self) -> BatchLog:
        return BatchLog(
            self.quarantine_path,
            {"msg_offset": "bigint", "reason": "string", "payload": "binary"},
        )

    def start(self, messages: DataFrame, consumer: Consumer) -> StreamingQuery:
        is_invalid = col("reason").isNotNull()

        def route_batch(batch: DataFrame, batch_id: int) -> None:
            with computed(
                batch.withColumn("payload", when(is_invalid, col("payload")))
            ) as cached_batch:
                self.table.append(cached_batch.filter(is_invalid), batch_id)
                self.landed.append(cached_batch.filter(~is_invalid), batch_id)

        return consumer.each_batch(decode_with_reason(messages), route_batch)


@dataclass(frozen=True)
class DistinctMessages:
    """Appends messages that have both ids, deduplicated over the full stream history. Corrections are kept."""

    path: str

    @property
    def table(self) -> BatchLog:
        return BatchLog(self.path, {name: LANDED_ITEM[name] for name in ITEM_MESSAGE})

    def start(self, messages: DataFrame, consumer: Consumer) -> StreamingQuery:
        items = decode(messages, keep=()).dropna(subset=ID_FIELDS)
        return consumer.each_update(
            first_seen_per_key(items, items.columns), self.table.append
        )
