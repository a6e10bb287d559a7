"""Directory layout of the data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from marketlake.schemas import ID_COLUMNS
from marketlake.sources import filesystem
from marketlake.sources.current import MergeOnReadTable
from marketlake.sources.parquet import ParquetTable
from marketlake.workspace import new_folder

DATED_BY = {"order_items": "order_date"}


@dataclass(frozen=True)
class Lake:
    """A data lake whose paths are derived from the root and table name, so tables cannot collide."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at ``root`` or, if none is given, a temporary lake that lasts until the application ends."""
        return cls(root or new_folder(spark, "lake"))

    def exists(self, spark: SparkSession) -> bool:
        return any(
            filesystem.exists(spark, f"{self.root}/{layer}")
            for layer in ("bronze", "silver")
        )

    def bronze(self, entity: str) -> ParquetTable:
        """Return the entity's table of raw source rows."""
        return ParquetTable(
            f"{self.root}/bronze/{entity}", dated_by=DATED_BY.get(entity)
        )

    def silver(self, entity: str) -> MergeOnReadTable:
        """Return the entity's cleaned table, one row per id. All upserts go to this table, and all reports read it."""
        base = ParquetTable(
            f"{self.root}/silver/{entity}", dated_by=DATED_BY.get(entity)
        )
        return MergeOnReadTable(base, ID_COLUMNS[entity])

    def gold(self, report: str) -> ParquetTable:
        return ParquetTable(f"{self.root}/gold/{report}")

    def landing(self, name: str) -> str:
        """Return the landing directory, where rows are appended as they arrive."""
        return f"{self.root}/landing/{name}"

    def history(self, entity: str) -> str:
        """Return the directory of the entity's SCD Type 2 history."""
        return f"{self.root}/history/{entity}"

    def live(self, name: str) -> str:
        """Return the directory of a table maintained by a streaming query."""
        return f"{self.root}/live/{name}"

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint directory for a stream's progress and state."""
        return f"{self.root}/checkpoints/{stream}"
