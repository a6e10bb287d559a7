"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's immediate children, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the paths as a single string, "{folder/a,folder/b}", because thousands of separate Py4J calls are slow.
    apache = spark._jvm.org.apache
    paths = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    )
    return [name[:-1] for name in paths.split(f"{fs.makeQualified(hadoop_path)}/")[1:]]


def make_temporary(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, to
    )
    fs.mkdirs(fs.makeQualified(target).getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} could not be moved to {to}.")


@contextmanager
def staged(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> Iterator[None]:
    """Write a staging directory and delete it when the block succeeds. On failure, it is kept for a rerun."""
    write(folder)
    yield
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # Looking up the fully qualified name takes one JVM call, whereas dotted access takes one per segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
