"""Upserts from the item stream into keyed tables.

The row version with the highest ``msg_offset`` is retained, so replayed or out-of-order batches are safe.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators.combine import align_to_schema
from marketlake.operators.dedup import deduplicate_by_key
from marketlake.operators.joins import join_on
from marketlake.schemas import LANDED_ITEM
from marketlake.sources.current import MergeOnReadTable
from marketlake.sources.protocols import KeyedStore
from marketlake.sources.versioned import KeyedTable
from marketlake.streaming.consumer import Consumer
from marketlake.streaming.messages import decode, silver_items
from marketlake.workspace import computed

STORE_KEYS = ("order_id", "order_item_id")


@dataclass(frozen=True)
class ItemStore:
    """Upserts decoded messages with non-null order and item IDs into a store sequenced by ``msg_offset``."""

    table: KeyedStore

    @classmethod
    def in_folder(cls, path: str) -> "ItemStore":
        return cls(KeyedTable(path, LANDED_ITEM, STORE_KEYS, sequence_by="msg_offset"))

    def start(self, messages: DataFrame, consumer: Consumer) -> StreamingQuery:
        return consumer.each_batch(
            decode(messages).dropna(subset=STORE_KEYS), self.apply
        )

    def apply(self, items: DataFrame, _batch_id: int) -> None:
        self.table.upsert(deduplicate_by_key(items, STORE_KEYS, ["msg_offset"]))


@dataclass(frozen=True)
class LiveSilverItems:
    """Casts messages to the silver schema and upserts them into the silver items table used by the reports.

    The table at ``offsets_path`` tracks the latest offset for each item so that stale messages are ignored.
    """

    items: MergeOnReadTable
    offsets_path: str

    @property
    def table(self) -> "LiveSilverItems":
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the items with their ``msg_offset``, which is null for items never written by the stream."""
        return join_on(
            self.items.read(spark), self._offsets.read(spark), ["order_item_id"], "left"
        )

    def start(self, messages: DataFrame, consumer: Consumer) -> StreamingQuery:
        columns = (
            dict(self.items.read(messages.sparkSession).dtypes) | self._offsets.columns
        )
        return consumer.each_batch(
            align_to_schema(silver_items(messages), columns), self.apply
        )

    def apply(self, items: DataFrame, _batch_id: int) -> None:
        with computed(
            deduplicate_by_key(items, ["order_item_id"], ["msg_offset"])
        ) as latest:
            existing = self._offsets.read(
                items.sparkSession, matching=latest.select("order_item_id")
            )
            joined = latest.join(
                existing.withColumnRenamed("msg_offset", "known_offset"),
                "order_item_id",
                "left",
            )
            updates = joined.filter(
                col("known_offset").isNull() | (col("msg_offset") > col("known_offset"))
            )
            self.items.upsert(updates)
            self._offsets.upsert(latest)

    @property
    def _offsets(self) -> KeyedTable:
        columns = {"order_item_id": "bigint", "msg_offset": "bigint"}
        return KeyedTable(
            self.offsets_path, columns, ["order_item_id"], sequence_by="msg_offset"
        )
