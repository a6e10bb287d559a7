"""A directory of source extracts, one ``NAME.parquet`` per table, used in place of the live systems.

Besides the seven entities, it may contain later extracts (``order_items_later``, ``customers_later``), the archived
item topic (``item_messages``, or ``topic_records`` by partition), raw CSV export lines (``csv_lines``), the user
store (``app_users``) and help desk claims (``refund_claims``).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import BY_ENTITY
from marketlake.sources.csv_exports import export_lines, parse_lines
from marketlake.sources.parquet import ParquetTable
from marketlake.sources.topics import ArchivedPartitions, FolderTopic

# Limits how much data is reprocessed when a replay of the archived topic is interrupted.
REPLAY_BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class Extracts:
    spark: SparkSession
    folder: str

    def source(self, name: str) -> ParquetTable:
        return ParquetTable(f"{self.folder}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.source(name).read(self.spark)

    def csv_export(self, entity: str) -> DataFrame:
        """Read an entity's CSV export using its declared schema."""
        return parse_lines(
            export_lines(self.table("csv_lines"), entity), BY_ENTITY[entity]
        )

    def item_topic(self) -> FolderTopic:
        return FolderTopic(
            self.source("item_messages").path,
            {"maxBytesPerTrigger": str(REPLAY_BATCH_BYTES)},
        )

    def item_stream(self) -> DataFrame:
        return self.item_topic().stream(self.spark)

    def item_partitions(self) -> ArchivedPartitions:
        return ArchivedPartitions(
            self.source("topic_records").path,
            {"maxBytesPerTrigger": str(REPLAY_BATCH_BYTES)},
        )
