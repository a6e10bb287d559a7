"""Message topics: Kafka, and a Parquet-backed equivalent for archives, replays and tests."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    get_json_object,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from marketlake.functions.dates import SECONDS_PER_DAY
from marketlake.schemas import ENVELOPE, PARTITION_RECORD, Columns, to_ddl
from marketlake.sources import filesystem
from marketlake.sources.parquet import ParquetTable, empty_dataframe

MAX_KAFKA_PARTITIONS = 1 << 16

# A time-based offset packs 40 bits of milliseconds since 2020, followed by a sequence number and the partition.
OFFSET_EPOCH_MILLIS = 1_577_836_800_000
MILLISECONDS = 1 << 40
TURNS = 1 << 14
TIMED_PARTITIONS = 1 << 9

# A delivery delay longer than this is treated as clock skew.
MAX_DELAY_DAYS = 180


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka connector, which must be on the classpath.

    Messages are unkeyed by default, so an item's messages can land in any partition and are ordered by timestamp.
    Setting ``key_field`` to a payload field, such as the item id, routes them to one partition with strict ordering.
    ``format`` can name another compatible connector.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    format: str = "kafka"
    key_field: str | None = None

    def source_options(self, starting_offsets: str) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
        }
        return defaults | dict(self.options)

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
            **self.options,
        }

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(col("payload").alias("value"))
        if self.key_field:
            records = records.withColumn(
                "key",
                get_json_object(col("value").cast("string"), f"$.{self.key_field}"),
            )
        records.write.format(self.format).options(**self.sink_options()).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return self._envelopes(spark.read, "earliest")

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._envelopes(spark.readStream, "earliest")

    def follow(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return self._envelopes(spark.readStream, "latest")

    def _envelopes(
        self, reader: DataFrameReader | DataStreamReader, starting_offsets: str
    ) -> DataFrame:
        records = (
            reader.format(self.format)
            .options(**self.source_options(starting_offsets))
            .load()
        )
        return kafka_envelopes(records, keyed=bool(self.key_field))


def kafka_envelopes(records: DataFrame, keyed: bool = False) -> DataFrame:
    """Convert Kafka records to envelopes with a global offset across partitions, where higher means later.

    Unkeyed records are ordered by timestamp, then by Kafka offset modulo ``TURNS`` within a millisecond. Their global
    offset is unique as long as no partition has more than ``TURNS`` records with the same timestamp.
    """
    offset = col("offset")
    partition = col("partition")
    if keyed:
        global_offset = offset * MAX_KAFKA_PARTITIONS + partition
    else:
        millis = least(
            greatest(unix_millis("timestamp") - OFFSET_EPOCH_MILLIS, lit(0)),
            lit(MILLISECONDS - 1),
        )
        overflow_error = raise_error(
            lit(f"A topic of more than {TIMED_PARTITIONS} partitions needs a key.")
        )
        checked_partition = when(partition < TIMED_PARTITIONS, partition).otherwise(
            overflow_error
        )
        global_offset = (
            millis * TURNS + offset % TURNS
        ) * TIMED_PARTITIONS + checked_partition
    return records.select(global_offset, "timestamp", "value").toDF(*ENVELOPE)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or folder. Supports one publisher at a time.

    ``options`` go to Spark's file stream source; ``maxBytesPerTrigger`` or ``maxFilesPerTrigger`` limits batch size.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        next_offset = self._end(messages.sparkSession).first().next_offset
        messages.select(
            (monotonically_increasing_id() + next_offset).alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            "payload",
        ).write.parquet(self.path, "append")

    def read(self, spark: SparkSession) -> DataFrame:
        if not filesystem.exists(spark, self.path):
            return empty_dataframe(spark, ENVELOPE)
        return ParquetTable(self.path, ENVELOPE).read(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        return _file_stream(spark, self.path, ENVELOPE, self.options)

    def follow(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        subscription = ParquetTable(
            f"{checkpoint}/subscription", {"next_offset": "bigint"}
        )
        if not subscription.exists(spark):
            subscription.replace(self._end(spark))
        return self.stream(spark).filter(
            col("msg_offset") >= subscription.read(spark).first().next_offset
        )

    def _end(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).agg(
            coalesce(F.max("msg_offset") + 1, lit(0)).alias("next_offset")
        )


@dataclass(frozen=True)
class ArchivedPartitions:
    """The partitions of an unkeyed topic, archived as Parquet records with both producer and log append timestamps.

    Neither timestamp is enough to order an item's messages: by append time a late sale would overwrite its refund,
    and by producer time a future-dated message would override every correction. Messages are therefore ordered by
    producer time, falling back to append time when clock skew is detected.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    longest_delay_days: int = MAX_DELAY_DAYS

    def stream(self, spark: SparkSession) -> DataFrame:
        event_time = when(
            has_clock_skew(self.longest_delay_days), col("append_time")
        ).otherwise(col("msg_time"))
        records = _file_stream(spark, self.path, PARTITION_RECORD, self.options)
        timestamped = records.select(
            "msg_partition", "msg_offset", event_time, "payload"
        )
        return kafka_envelopes(
            timestamped.toDF("partition", "offset", "timestamp", "value")
        )


def delay_seconds() -> Column:
    """Return an archived record's producer-to-broker delay in seconds, assuming both clocks are accurate."""
    return (unix_micros("append_time") - unix_micros("msg_time")) / 1e6


def has_clock_skew(max_delay_days: int = MAX_DELAY_DAYS) -> Column:
    """Return whether an archived record's delivery delay is negative or exceeds ``max_delay_days``."""
    return ~delay_seconds().between(0, max_delay_days * SECONDS_PER_DAY)


def _file_stream(
    spark: SparkSession, path: str, columns: Columns, options: Mapping[str, str]
) -> DataFrame:
    # Use a glob pattern so the path can also be a single file or a folder that does not exist yet.
    parent, slash, name = filesystem.escape_glob(path.rstrip("/")).rpartition("/")
    return (
        spark.readStream.schema(to_ddl(columns))
        .options(**options)
        .parquet(f"{parent}{slash}{{{name}}}")
    )
