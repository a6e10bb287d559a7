"""A merge-on-read table with one row per key that accepts upserts between periodic rebuilds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marketlake.operators.combine import align_to_schema_strict
from marketlake.operators.joins import fits_broadcast, join_on, lookup
from marketlake.operators.pruning import prune_by_key_ranges
from marketlake.schemas import quoted
from marketlake.sources import filesystem
from marketlake.sources.parquet import ParquetTable
from marketlake.sources.versioned import KeyedTable
from marketlake.workspace import materialize, scratch

# Compact only once upserts reach this fraction of the base table's size, to limit write amplification.
COMPACTION_THRESHOLD_RATIO = 0.25


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that writes upserts as deltas in a hidden directory under ``base``, so a rebuild replaces them too."""

    base: ParquetTable
    key: str

    def exists(self, spark: SparkSession) -> bool:
        return self.base.exists(spark)

    def replace(self, df: DataFrame) -> None:
        self.base.replace(df)

    def store(self, df: DataFrame) -> DataFrame:
        return self.base.store(df)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._corrected(self.base.read(spark))

    def matching(self, ids: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows for the given IDs, or their state prior to upsert version ``before``."""
        ids = ids.select(self.key)
        base_df = join_on(
            prune_by_key_ranges(self.base.read(ids.sparkSession), ids, self.key),
            ids,
            [self.key],
            "left_semi",
        )
        return self._corrected(
            base_df,
            lambda upserts: upserts.read(ids.sparkSession, before, matching=ids),
        )

    def on_days(self, days: DataFrame) -> DataFrame:
        """Return the rows for the given dates (null-safe), reading only the matching month partitions."""
        return lookup(
            self._corrected(self.base.months_of(days)),
            days,
            days.columns,
            "left_semi",
            match_nulls=True,
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert a batch of rows with unique keys. The batch is skipped if all its rows were already upserted."""
        spark = df.sparkSession
        self.base.recover(spark)
        upserts = self._upserts(self.base.read(spark))
        df = align_to_schema_strict(
            df.select(*map(quoted, upserts.columns)), upserts.columns
        )
        if upserts.latest_version(spark) < 0:
            upserts.upsert(df)
            return
        with scratch(spark):
            # Materialize the input because it is read several times and may be expensive to recompute.
            df = materialize(df, "upsert")
            if self._is_repeat(df, upserts):
                return
            if self._is_worth_folding(spark, upserts):
                self.compact(spark)
            upserts.upsert(df)

    def compact(self, spark: SparkSession) -> None:
        """Merge the upserts into the base table so that any Parquet reader sees the current rows."""
        self.replace(self.read(spark))

    def state(self, spark: SparkSession) -> tuple[str, int]:
        """Return the base table's generation ID and its upsert count. Any change to the table changes this pair."""
        return (
            self.base.edition(spark),
            KeyedTable(self._upsert_folder, {}, [self.key]).latest_version(spark) + 1,
        )

    def upserted_ids(self, spark: SparkSession, since: int) -> DataFrame:
        return (
            self._upserts(self.base.read(spark))
            .written(spark, since)
            .select(self.key)
            .distinct()
        )

    @property
    def _upsert_folder(self) -> str:
        return f"{self.base.path}/_upserts"

    def _upserts(self, base_df: DataFrame) -> KeyedTable:
        return KeyedTable(self._upsert_folder, dict(base_df.dtypes), [self.key])

    def _corrected(
        self,
        base_df: DataFrame,
        read_upserts: Callable[[KeyedTable], DataFrame] | None = None,
    ) -> DataFrame:
        spark = base_df.sparkSession
        if not filesystem.exists(spark, self._upsert_folder):
            return base_df
        upserts = self._upserts(base_df)
        updates_df = read_upserts(upserts) if read_upserts else upserts.read(spark)
        ids = (updates_df if read_upserts else upserts.written(spark)).select(self.key)
        return join_on(
            base_df,
            broadcast(ids) if fits_broadcast(ids) else ids,
            [self.key],
            "left_anti",
        ).union(updates_df)

    def _is_repeat(self, df: DataFrame, upserts: KeyedTable) -> bool:
        """Return whether all rows were already upserted. Any new ID short-circuits the full-row comparison."""
        spark, ids = df.sparkSession, df.select(self.key)
        new_ids = join_on(
            ids,
            upserts.written(spark).select(self.key),
            [self.key],
            "left_anti",
            match_nulls=True,
        )
        return (
            new_ids.isEmpty()
            and df.exceptAll(upserts.read(spark, matching=ids)).isEmpty()
        )

    def _is_worth_folding(self, spark: SparkSession, upserts: KeyedTable) -> bool:
        if fits_broadcast(upserts.written(spark).select(self.key)):
            return False
        upsert_bytes, total_bytes = (
            filesystem.size_of(spark, path) for path in (upserts.path, self.base.path)
        )
        return upsert_bytes >= COMPACTION_THRESHOLD_RATIO * (total_bytes - upsert_bytes)
