"""Match refunds to their original sales, regardless of how late either event arrives."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, unix_micros
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.items import is_completed, is_refunded
from marketlake.operators.joins import lookup
from marketlake.sources.versioned import BatchLog, KeyedTable
from marketlake.streaming.consumer import Consumer
from marketlake.streaming.messages import decode, is_valid_id
from marketlake.workspace import computed

REFUND_WINDOW_HOURS = 336
MICROS_PER_HOUR = 3_600_000_000

EVENT_COLUMNS = {
    "order_item_id": "bigint",
    "msg_offset": "bigint",
    "sent": "bigint",
    "item_status": "string",
    "line_total": "double",
}
MATCH_COLUMNS = {
    "sale_offset": "bigint",
    "refund_offset": "bigint",
    "order_item_id": "bigint",
    "hours_to_refund": "double",
    "refunded_total": "double",
}


@dataclass(frozen=True)
class RefundMatches:
    """Appends each sale-refund match exactly once, as soon as both messages have arrived.

    Every sale and refund is stored once, and each batch reads back earlier events only for the items it contains.
    """

    folder: str
    window_hours: int = REFUND_WINDOW_HOURS

    @property
    def table(self) -> BatchLog:
        return BatchLog(f"{self.folder}/pairs", MATCH_COLUMNS)

    @property
    def events(self) -> KeyedTable:
        return KeyedTable(
            f"{self.folder}/events", EVENT_COLUMNS, ["order_item_id", "msg_offset"]
        )

    def start(self, messages: DataFrame, consumer: Consumer) -> StreamingQuery:
        sent_micros = unix_micros("msg_time").alias("sent")
        events = decode(
            messages,
            ("order_item_id", "item_status", "line_total"),
            keep=("msg_offset", sent_micros),
        )
        is_relevant = is_valid_id(col("order_item_id")) & (
            is_completed() | is_refunded()
        )
        return consumer.each_batch(events.filter(is_relevant), self.apply)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        self.events.upsert(events, batch_id)
        batch = self.events.changes(spark, batch_id)
        with computed(
            self.events.read(
                spark, batch_id, matching=batch.select("order_item_id").distinct()
            )
        ) as history:
            new_refund_pairs = refund_matches(
                batch.union(history), batch, self.window_hours
            )
            self.table.append(
                new_refund_pairs.union(
                    refund_matches(batch, history, self.window_hours)
                ),
                batch_id,
            )


def refund_matches(
    sale_events: DataFrame, refund_events: DataFrame, window_hours: int
) -> DataFrame:
    """Return every sale-refund pair for the same item where the refund was sent within ``window_hours`` after the sale.

    Each refund joins only its own time bucket and the previous one. Sales of frequently resent items are salted.
    """
    window_micros = window_hours * MICROS_PER_HOUR
    bucket = expr(f"sent DIV {window_micros}")
    sales = sale_events.filter(is_completed()).select(
        "order_item_id",
        bucket.alias("period"),
        col("msg_offset").alias("sale_offset"),
        col("sent").alias("sold"),
    )
    refunds = refund_events.filter(is_refunded()).select(
        "order_item_id",
        explode(array(bucket - 1, bucket)).alias("period"),
        col("msg_offset").alias("refund_offset"),
        col("sent").alias("refunded"),
        col("line_total").alias("refunded_total"),
    )
    elapsed_micros = col("refunded") - col("sold")
    hours_to_refund = (elapsed_micros / MICROS_PER_HOUR).alias("hours_to_refund")
    return (
        lookup(sales, refunds, ["order_item_id", "period"])
        .filter((elapsed_micros > 0) & (elapsed_micros <= window_micros))
        .select(
            "sale_offset",
            "refund_offset",
            "order_item_id",
            hours_to_refund,
            "refunded_total",
        )
    )
