"""Parquet-backed batch tables and streaming landing tables."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year

from marketlake.functions.dates import day_column
from marketlake.operators.joins import estimated_bytes
from marketlake.schemas import LANDED_ITEM, Columns, to_ddl
from marketlake.sources import filesystem
from marketlake.workspace import materialize

MONTH_PARTITION_COLUMN = "_month"

# Below this size, a full scan is faster than opening the many small files that monthly partitioning creates.
MONTHLY_FROM_BYTES = 256 << 20


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *(
                lit(None).cast(data_type).alias(name)
                for name, data_type in columns.items()
            )
        )
        .limit(0)
    )


@dataclass(frozen=True)
class ParquetTable:
    """A single-writer table stored in one Parquet directory. An interrupted write never loses rows.

    Declaring ``columns`` avoids reading the schema from a file footer. If ``dated_by`` names a date or date string
    column, a large table is partitioned by month. The month partition column is hidden on read.
    """

    path: str
    columns: Columns | None = None
    partition_by: Sequence[str] = ()
    dated_by: str | None = None

    def targets(self) -> set[str]:
        return {self.path.rstrip("/")}

    def exists(self, spark: SparkSession) -> bool:
        return bool(_list_data_entries(spark, self._intact_folder(spark)))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._with_months(spark).drop(MONTH_PARTITION_COLUMN)

    def last_month(self, spark: SparkSession) -> DataFrame:
        """Read the latest month partition, found by directory name, or all rows if not partitioned by month."""
        folder = self._intact_folder(spark)
        months = _list_month_partitions(spark, folder)
        if not months:
            return self.read(spark)
        return self._reader(spark).parquet(
            f"{folder}/{MONTH_PARTITION_COLUMN}={max(months)}"
        )

    def months_of(self, days: DataFrame) -> DataFrame:
        """Read the month partitions covering the given dates, or all rows if not partitioned by month."""
        rows = self._with_months(days.sparkSession)
        if MONTH_PARTITION_COLUMN not in rows.columns:
            return rows
        months = [
            month
            for (month,) in days.select(_month(days, self.dated_by))
            .distinct()
            .collect()
        ]
        return rows.filter(col(MONTH_PARTITION_COLUMN).isin(months)).drop(
            MONTH_PARTITION_COLUMN
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table via a sibling staging directory. The rows may be derived from the table itself.

        If the overwrite is interrupted after staging, reads use the staged copy until the next writer completes it.
        """
        spark = rows.sparkSession
        if self._intact_folder(spark) != self.path:
            rows = materialize(rows, "replacement")
            self.recover(spark)
        partition_by_month = (
            bool(self.dated_by) and estimated_bytes(rows) >= MONTHLY_FROM_BYTES
        )
        with filesystem.staged(
            spark, self._beside, partial(self._write, rows, partition_by_month)
        ):
            if filesystem.exists(spark, self.path):
                self._copy_in(spark)
            else:
                filesystem.move(spark, self._beside, self.path)

    def store(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads the written data."""
        self.replace(rows)
        return (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(self.path)
            .drop(MONTH_PARTITION_COLUMN)
        )

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows and return a DataFrame that reads the new files. Empty input leaves the table unchanged.

        The rows are written once to a hidden staging directory, and the files are then moved into the table.
        """
        spark = rows.sparkSession
        self.recover(spark)
        reader = spark.read.schema(rows.schema)
        partition_by_month = bool(
            self.dated_by and _list_month_partitions(spark, self.path)
        )
        with filesystem.staged(
            spark, self._incoming, partial(self._write, rows, partition_by_month)
        ):
            staged_files = list(_list_data_files(spark, self._incoming))
            if reader.parquet(
                *(
                    filesystem.escape_glob(f"{self._incoming}/{file}")
                    for file in staged_files
                )
            ).isEmpty():
                return empty_dataframe(spark, dict(rows.dtypes))
            appended_paths = self._move_in(spark, staged_files)
        return (
            reader.option("basePath", self.path)
            .parquet(*map(filesystem.escape_glob, appended_paths))
            .drop(MONTH_PARTITION_COLUMN)
        )

    def recover(self, spark: SparkSession) -> None:
        """Complete an overwrite or append that was interrupted after all its rows were staged."""
        if self._intact_folder(spark) != self.path:
            self._copy_in(spark)
        if is_write_complete(spark, self._incoming) and (
            staged_files := list(_list_data_files(spark, self._incoming))
        ):
            self._move_in(spark, staged_files)

    def lay_out(self, spark: SparkSession) -> None:
        """Rewrite a ``dated_by`` table with month partitions once appends have made it large enough."""
        if self.dated_by and not _list_month_partitions(spark, self.path):
            if filesystem.size_of(spark, self.path) >= 2 * MONTHLY_FROM_BYTES:
                self.replace(self.read(spark))

    def edition(self, spark: SparkSession) -> str:
        """Get or create the table's generation ID, which is stable until the table is overwritten."""
        if not self.notes(spark, "edition"):
            self.note(spark, "edition", uuid.uuid4().hex)
        return self.notes(spark, "edition")[0]

    def append_count(self, spark: SparkSession) -> int:
        return len(self.notes(spark, "appends"))

    def appended_since(self, spark: SparkSession, count: int) -> DataFrame:
        """Return the rows added after this generation's first ``count`` appends, without opening other files."""
        is_new = col("_metadata.file_name").between(_append_prefix(count), "added-~")
        return self._with_months(spark).filter(is_new).drop(MONTH_PARTITION_COLUMN)

    def note(self, spark: SparkSession, subject: str, text: str) -> None:
        """Store a short metadata value under ``subject``. It persists until the table is overwritten."""
        filesystem.make_folder(spark, f"{self.path}/_notes/{subject}/{text}")

    def notes(self, spark: SparkSession, subject: str) -> list[str]:
        return sorted(filesystem.names_in(spark, f"{self.path}/_notes/{subject}"))

    @property
    def _beside(self) -> str:
        return f"{self.path.rstrip('/')}.replacement"

    @property
    def _incoming(self) -> str:
        return f"{self.path}/_incoming"

    def _intact_folder(self, spark: SparkSession) -> str:
        is_overwrite_incomplete = is_write_complete(
            spark, self._beside
        ) and not is_write_complete(spark, self.path)
        return self._beside if is_overwrite_incomplete else self.path

    def _reader(self, spark: SparkSession):
        return spark.read.schema(to_ddl(self.columns)) if self.columns else spark.read

    def _with_months(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark).parquet(self._intact_folder(spark))

    def _write(self, rows: DataFrame, partition_by_month: bool, folder: str) -> None:
        if partition_by_month:
            write_folder(
                rows.withColumn(MONTH_PARTITION_COLUMN, _month(rows, self.dated_by)),
                folder,
                [MONTH_PARTITION_COLUMN],
            )
        else:
            write_folder(rows, folder, self.partition_by)
        if (partition_by_month or self.partition_by) and not _list_data_entries(
            rows.sparkSession, folder
        ):
            # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
            write_folder(rows.limit(0), folder)

    def _copy_in(self, spark: SparkSession) -> None:
        rows = spark.read.parquet(self._beside)
        is_partitioned = any(
            "=" in name for name in _list_data_entries(spark, self._beside)
        )
        write_folder(
            rows,
            self.path,
            (self.partition_by or [MONTH_PARTITION_COLUMN]) if is_partitioned else (),
        )

    def _move_in(self, spark: SparkSession, files: list[str]) -> list[str]:
        prefix = _append_prefix(self.append_count(spark))
        target_paths = []
        for file in files:
            partition, separator, name = file.rpartition("/")
            target_paths.append(f"{self.path}/{partition}{separator}{prefix}-{name}")
            filesystem.move(spark, f"{self._incoming}/{file}", target_paths[-1])
        self.note(spark, "appends", prefix)
        return target_paths


def write_folder(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    rows.write.options(**options).parquet(folder, "overwrite", list(partition_by))


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains Spark's ``_SUCCESS`` marker."""
    return filesystem.exists(spark, f"{folder}/_SUCCESS")


def _list_data_entries(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in filesystem.names_in(spark, folder)
        if "=" in name or not name.startswith(("_", "."))
    ]


def _list_data_files(spark: SparkSession, folder: str) -> Iterator[str]:
    for name in _list_data_entries(spark, folder):
        yield from (
            (f"{name}/{file}" for file in _list_data_files(spark, f"{folder}/{name}"))
            if "=" in name
            else [name]
        )


def _list_month_partitions(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(name.removeprefix(f"{MONTH_PARTITION_COLUMN}="))
        for name in _list_data_entries(spark, folder)
        if name.startswith(f"{MONTH_PARTITION_COLUMN}=")
    ]


def _month(rows: DataFrame, date_column: str) -> Column:
    """Return the month as a ``yyyyMM`` integer, or 0 if the date is null."""
    day = day_column(rows, date_column)
    return coalesce(100 * year(day) + F.month(day), lit(0))


def _append_prefix(count: int) -> str:
    return f"added-{count:08d}"


@dataclass(frozen=True)
class LandingTable:
    """The landing directory for the item stream.

    Reads go through the stream's commit log, so uncommitted files left by a crashed writer are ignored.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        if not filesystem.exists(spark, f"{self.path}/_spark_metadata"):
            raise FileNotFoundError(f"No stream has committed anything to {self.path}.")
        return (
            spark.read.schema(to_ddl(LANDED_ITEM))
            .parquet(self.path)
            .select(*LANDED_ITEM)
        )


@dataclass(frozen=True)
class LandedItems:
    """A source that reads order items from a landing table and drops the message offsets."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return LandingTable(self.path).read(spark).drop("msg_offset")
