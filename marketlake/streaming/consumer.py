"""Helpers for starting streaming queries that resume from a checkpoint."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlake.sources.protocols import Source
from marketlake.workspace import computed

LIVE_TRIGGER_INTERVAL = "2 seconds"

STREAM_DEFAULTS = {
    # Some streams keep state for every item seen, so state size must not be limited by the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, a small cached batch would be written as one tiny file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Consumer:
    """A topic consumer, identified by its checkpoint location.

    If ``every`` is set, the query triggers at that interval until it is stopped. Otherwise, it processes the data
    available at startup and then terminates.
    """

    checkpoint: str
    every: str | None = None

    def append_to(
        self, stream: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append every row exactly once to a Parquet folder."""
        writer = (
            stream.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return self._start(stream.sparkSession, writer)

    def each_batch(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Call ``handler`` with each micro-batch of a stateless stream and its id. A failed batch is replayed."""
        return self._start(
            stream.sparkSession, stream.writeStream.foreachBatch(handler)
        )

    def each_update(
        self, aggregated: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler`` with the groups updated by each micro-batch of a streaming aggregation."""

        # Materialize the batch: Spark only advances state when it is evaluated, and a handler may skip a replay.
        def materialize_and_handle(batch: DataFrame, batch_id: int) -> None:
            with computed(batch):
                handler(batch, batch_id)

        writer = aggregated.writeStream.outputMode("update").foreachBatch(
            materialize_and_handle
        )
        return self._start(aggregated.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _with_default_settings(spark, STREAM_DEFAULTS):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


class StreamingTableJob(Protocol):
    """A streaming job that maintains an output table."""

    @property
    def table(self) -> Source: ...

    def start(self, messages: DataFrame, consumer: Consumer) -> StreamingQuery: ...


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
