"""Protocols for sources, sinks and stores, so that jobs can use their implementations interchangeably."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class Source(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows currently in the source."""


class Sink(Source, Protocol):
    def targets(self) -> set[str]:
        """Return the names and locations that a write replaces."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the sink with the given rows."""


class KeyedStore(Source, Protocol):
    def upsert(self, df: DataFrame) -> None:
        """Insert the rows, replacing existing rows with the same key."""


class Topic(Source, Protocol):
    """A log of messages, delivered as ``msg_offset``, ``msg_time`` and ``payload``."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``payload`` and block until all messages are delivered."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all messages, starting from the earliest offset."""

    def follow(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream only the messages published after the consumer with this checkpoint first subscribed."""


@dataclass(frozen=True)
class DataFrameSource:
    """An adapter that exposes a DataFrame as a ``Source``."""

    rows: DataFrame

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rows
