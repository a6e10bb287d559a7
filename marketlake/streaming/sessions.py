"""Customer sessionization that handles arbitrarily late messages.

Messages are pre-aggregated by customer, order and time slot, where the slot length equals the session inactivity gap.
A slot never spans two sessions, so only slots need to be sorted. Their number is bounded by the time range, even for
the most active customer.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators.joins import lookup
from marketlake.sources.versioned import KeyedTable
from marketlake.streaming.consumer import Consumer
from marketlake.streaming.messages import decode
from marketlake.workspace import computed

ACTIVITY_COLUMNS = {
    "customer_id": "string",
    "slot": "bigint",
    "order_id": "bigint",
    "batch_id": "bigint",
    "first_sent": "bigint",
    "last_sent": "bigint",
    "messages": "bigint",
}
SESSION_COLUMNS = {
    "customer_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "messages": "bigint",
    "order_count": "bigint",
}


@dataclass(frozen=True)
class CustomerSessions:
    """Maintains a sessions table in ``folder``. Inactivity longer than ``gap`` starts a new session."""

    folder: str
    gap: datetime.timedelta = datetime.timedelta(minutes=30)

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            f"{self.folder}/sessions", SESSION_COLUMNS, ["customer_id", "session_start"]
        )

    def start(self, messages: DataFrame, consumer: Consumer) -> StreamingQuery:
        events = decode(
            messages,
            ("customer_id", "order_id"),
            keep=[unix_micros("msg_time").alias("sent")],
        )
        return consumer.each_batch(events.filter(col("customer_id") != ""), self.apply)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Log a batch's activity and rebuild each customer's sessions, starting from the earliest one affected."""
        spark = events.sparkSession
        log = KeyedTable(
            f"{self.folder}/activity",
            ACTIVITY_COLUMNS,
            ["customer_id", "slot", "order_id", "batch_id"],
        )
        log.upsert(
            self._activity(events).withColumn("batch_id", lit(batch_id).cast("bigint")),
            batch_id,
        )
        first_events = (
            log.changes(spark, batch_id)
            .groupBy("customer_id")
            .agg(F.min("first_sent").alias("since"))
        )
        affected_sessions = (
            self.table.read(
                spark, batch_id, matching=first_events.select("customer_id")
            )
            .join(first_events, "customer_id")
            .filter(unix_micros("session_end") >= col("since") - self._gap_micros)
        )
        start_times = first_events.union(
            affected_sessions.select("customer_id", unix_micros("session_start"))
        )

        with computed(
            start_times.groupBy("customer_id").agg(F.min("since").alias("since"))
        ) as rebuild_starts:
            # Filter on the global minimum start time as a literal so the scan can skip older log files.
            min_start = rebuild_starts.agg(F.min("since")).first()[0]
            customer_activity = log.read(
                spark, matching=rebuild_starts.select("customer_id")
            )
            recent = customer_activity.filter(
                col("slot") > lit(min_start) - self._gap_micros
            )
            activity = lookup(recent, rebuild_starts, "customer_id").filter(
                col("first_sent") >= col("since")
            )
            self.table.upsert(
                self._sessions(activity, skew_of=recent),
                batch_id,
                replacing=affected_sessions,
            )

    @property
    def _gap_micros(self) -> int:
        return self.gap // datetime.timedelta(microseconds=1)

    def _activity(self, events: DataFrame) -> DataFrame:
        slot = (col("sent") - pmod("sent", lit(self._gap_micros))).alias("slot")
        return events.groupBy("customer_id", slot, "order_id").agg(
            F.min("sent").alias("first_sent"),
            F.max("sent").alias("last_sent"),
            count("*").alias("messages"),
        )

    def _sessions(self, activity: DataFrame, skew_of: DataFrame) -> DataFrame:
        window = Window.partitionBy("customer_id").orderBy("slot")
        idle_time = col("first_sent") - lag("last_sent").over(window)
        slots = (
            activity.groupBy("customer_id", "slot")
            .agg(
                F.min("first_sent").alias("first_sent"),
                F.max("last_sent").alias("last_sent"),
            )
            .withColumn(
                "opening",
                when(
                    idle_time.isNull() | (idle_time > self._gap_micros),
                    col("first_sent"),
                ),
            )
            .select(
                "customer_id",
                "slot",
                timestamp_micros(F.max("opening").over(window)).alias("session_start"),
            )
        )
        return (
            lookup(activity, slots, ["customer_id", "slot"], skew_of=skew_of)
            .groupBy("customer_id", "session_start")
            .agg(
                timestamp_micros(F.max("last_sent")).alias("session_end"),
                F.sum("messages").alias("messages"),
                count_distinct("order_id").alias("order_count"),
            )
        )
