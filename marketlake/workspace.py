"""Intermediate results that tolerate executor loss, either written to shared storage or cached with lineage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the configured directory for intermediate data. Only local mode falls back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
    )


def new_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary directory, deleted when the application or an enclosing ``scratch`` block exits."""
    scratch_dir = _scratch_folder.get()
    path = f"{scratch_dir or shared_root(spark)}/marketlake-{label}-{uuid.uuid4().hex}"
    (filesystem.make_folder if scratch_dir else filesystem.make_temporary)(spark, path)
    return path


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's temporary directories on exit so they do not accumulate in streaming jobs."""
    path = f"{shared_root(spark)}/marketlake-scratch-{uuid.uuid4().hex}"
    with filesystem.staged(spark, path, partial(filesystem.make_folder, spark)):
        token = _scratch_folder.set(path)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back to truncate lineage and get size statistics."""
    spark = rows.sparkSession
    path = f"{new_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def computed(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within a block. This provides size statistics, and lost partitions can be recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
