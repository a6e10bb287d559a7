"""Versioned Parquet tables with atomic, idempotent writes, for jobs that may be restarted at any point.

Each version is written to its own folder and is committed only once Spark marks the write as successful. Partial
writes are therefore invisible to readers, and replayed writes are skipped. A table supports one writer at a time.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from marketlake.operators.dedup import deduplicate_by_key
from marketlake.operators.joins import fits_broadcast, join_on, lookup
from marketlake.operators.pruning import prune_by_key_ranges
from marketlake.schemas import Columns, to_ddl, quoted
from marketlake.sources import filesystem
from marketlake.sources.parquet import is_write_complete, empty_dataframe, write_folder

_METADATA_COLUMNS = {"_present": "boolean", "_version": "bigint"}

# Versions are grouped into parent folders by number, so finding the active ones avoids listing the full history.
STEPS_PER_SHELF = 1_000


class StaleWriterError(RuntimeError):
    """Raised when a writer is too far behind its table to be a replay, so skipping the write could lose rows."""

    def __init__(self, path: str, version: int):
        super().__init__(
            f"{path} is already past step {version}. Was the checkpoint of its stream lost or replaced?"
        )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one folder per micro-batch. Any Parquet reader can read it."""

    path: str
    columns: Columns

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping a replay of the latest one."""
        if is_write_complete(df.sparkSession, self._folder(batch_id + 1)):
            raise StaleWriterError(self.path, batch_id)
        _write_once(df.select(*self.columns), self._folder(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        batch_ids = sorted(
            batch_id
            for (batch_id,) in _list_numbered_folders(spark, self.path, r"batch=(\d+)")
        )
        # Batches are written in order, so only the last can be uncommitted.
        if batch_ids and not is_write_complete(spark, self._folder(batch_ids[-1])):
            batch_ids.pop()
        return _read_folders(
            spark, [self._folder(batch_id) for batch_id in batch_ids], self.columns
        )

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read one committed batch. A negative ``batch_id`` returns an empty DataFrame."""
        return _read_folders(
            spark, [self._folder(batch_id)] if batch_id >= 0 else [], self.columns
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class Span(NamedTuple):
    """An inclusive version range, ``first`` to ``last``, whose net changes are stored in one folder."""

    first: int
    last: int

    def lies_within(self, other: "Span") -> bool:
        return self != other and other.first <= self.first and self.last <= other.last


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the row with the highest ``sequence_by`` value, if that column is configured, and then the highest
    version. Null is treated as a regular key value.
    """

    path: str
    columns: Columns
    keys: Sequence[str]
    sequence_by: str | None = None
    max_folders: int = 16

    def latest_version(self, spark: SparkSession) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((span.last for span in self._live(spark)), default=-1)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, which must have unique keys, and delete any keys in ``replacing`` that are not in ``df``.

        If a ``version`` is given, such as a micro-batch id, a replay of the latest version is skipped.
        """
        spark = df.sparkSession
        live = self._live(spark)
        latest = live[-1].last if live else -1
        version = latest + 1 if version is None else version
        if version < latest:
            raise StaleWriterError(self.path, version)
        if version == latest:
            return
        if len(live) >= self.max_folders:
            self._fold(spark, self._worth_folding(spark, live))

        delta = df.select(*map(quoted, self.columns), lit(True).alias("_present"))
        if replacing is not None and live:
            tombstones = replacing.select(*self.keys, lit(False).alias("_present"))
            delta = deduplicate_by_key(
                delta.unionByName(tombstones, allowMissingColumns=True),
                self.keys,
                ["_present"],
            )
        _write_once(
            delta.withColumn("_version", lit(version).cast("bigint")),
            self._folder(Span(version, version)),
        )

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the one ``before`` a version, optionally filtered to keys in ``matching``."""
        df = self._resolve(spark, self._live(spark, before), matching)
        return df.filter("_present").drop(*_METADATA_COLUMNS)

    def changes(self, spark: SparkSession, version: int) -> DataFrame:
        """Return the rows written in ``version``, which should be the latest version."""
        return self._stored(spark, [Span(version, version)]).drop(*_METADATA_COLUMNS)

    def written(self, spark: SparkSession, since: int = 0) -> DataFrame:
        """Return the unmerged rows from version ``since`` onwards. A key may appear more than once."""
        df = self._stored(
            spark, [span for span in self._live(spark) if span.last >= since]
        )
        return df.filter(col("_version") >= since).drop(*_METADATA_COLUMNS)

    def compact(self, spark: SparkSession) -> None:
        """Compact all changes into one folder, which can then be read without a join."""
        self._fold(spark, self._live(spark))

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List folders superseded by compaction. They are retained for in-flight readers and can be expired later."""
        live = self._live(spark)
        return [
            self._folder(span)
            for span in self._spans(spark)
            if any(span.lies_within(other) for other in live)
        ]

    def _resolve(
        self, spark: SparkSession, spans: list[Span], matching: DataFrame | None = None
    ) -> DataFrame:
        """Merge spans into the latest row per key. When the deltas are small, unchanged base rows are not shuffled."""
        base = self._stored(spark, spans[:1], matching)
        deltas = self._stored(spark, spans[1:], matching)
        if len(spans) <= 1:
            return base
        changed_keys = deltas.select(*self.keys)
        if matching is not None or not fits_broadcast(changed_keys):
            return self._winners(base.union(deltas))

        changed_keys = broadcast(changed_keys)
        if self.sequence_by:
            deltas = deltas.union(
                join_on(base, changed_keys, self.keys, "left_semi", match_nulls=True)
            )
        unchanged = join_on(
            base, changed_keys, self.keys, "left_anti", match_nulls=True
        )
        return unchanged.union(self._winners(deltas))

    def _winners(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key.

        Keys are unique within a folder, so no value column is needed as a tiebreaker and only used columns are shuffled.
        """
        order_by = [self.sequence_by, "_version"] if self.sequence_by else ["_version"]
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*map(desc, order_by))
        )
        return (
            df.withColumn("_place", row_number)
            .filter(col("_place") == 1)
            .drop("_place")
        )

    def _fold(self, spark: SparkSession, spans: list[Span]) -> None:
        if len(spans) < 2:
            return
        df = self._resolve(spark, spans)
        if not self._live(spark, before=spans[0].first):
            df = df.filter("_present")
        # Sort by key so that lookups for a small batch benefit from data skipping.
        _write_once(
            df.orderBy(*self.keys), self._folder(Span(spans[0].first, spans[-1].last))
        )

    def _worth_folding(self, spark: SparkSession, live: list[Span]) -> list[Span]:
        """Select the spans to compact, so that large folders are rarely rewritten.

        Start at the first span that is no larger than all later spans combined, or fall back to the last two.
        """
        sizes = [filesystem.size_of(spark, self._folder(span)) for span in live]
        start_indices = (
            index
            for index, size in enumerate(sizes[:-2])
            if size <= sum(sizes[index + 1 :])
        )
        return live[next(start_indices, -2) :]

    def _live(self, spark: SparkSession, before: int | None = None) -> list[Span]:
        """Return the widest committed spans that together cover every version, oldest first."""
        live = []
        while not live or live[0].first > 0:
            candidates = self._spans(spark, live[0].first if live else before)
            span = next(
                (
                    span
                    for span in candidates
                    if is_write_complete(spark, self._folder(span))
                ),
                None,
            )
            if span is None:
                break
            live.insert(0, span)
        return live

    def _spans(self, spark: SparkSession, before: int | None = None) -> Iterator[Span]:
        """Yield the spans that end ``before`` a version, latest first, then widest first."""
        before = float("inf") if before is None else before
        for (group,) in sorted(
            _list_numbered_folders(spark, self.path, r"steps-(\d+)"), reverse=True
        ):
            if group < before:
                spans = map(
                    Span._make,
                    _list_numbered_folders(
                        spark, f"{self.path}/steps-{group}", r"(\d+)-(\d+)"
                    ),
                )
                earlier_spans = [span for span in spans if span.last < before]
                yield from sorted(
                    earlier_spans, key=lambda span: (-span.last, span.first)
                )

    def _stored(
        self, spark: SparkSession, spans: list[Span], matching: DataFrame | None = None
    ) -> DataFrame:
        df = _read_folders(
            spark,
            [self._folder(span) for span in spans],
            {**self.columns, **_METADATA_COLUMNS},
        )
        if matching is None or not spans:
            return df
        # The full key is unique within a folder, but a join on a partial key can be skewed.
        join = join_on if len(matching.columns) == len(self.keys) else lookup
        df = prune_by_key_ranges(df, matching, matching.columns[0])
        return join(df, matching, matching.columns, "left_semi", match_nulls=True)

    def _folder(self, span: Span) -> str:
        return f"{self.path}/steps-{span.last - span.last % STEPS_PER_SHELF}/{span.first:010d}-{span.last:010d}"


def _list_numbered_folders(
    spark: SparkSession, path: str, pattern: str
) -> list[tuple[int, ...]]:
    matches = (re.fullmatch(pattern, name) for name in filesystem.names_in(spark, path))
    return [tuple(map(int, match.groups())) for match in matches if match]


def _write_once(df: DataFrame, folder: str) -> None:
    if not is_write_complete(df.sparkSession, folder):
        write_folder(df, folder)


def _read_folders(
    spark: SparkSession, folders: list[str], columns: Columns
) -> DataFrame:
    return (
        spark.read.schema(to_ddl(columns)).parquet(*folders)
        if folders
        else empty_dataframe(spark, columns)
    )
