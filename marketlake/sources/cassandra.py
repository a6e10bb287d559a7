"""Cassandra tables. Requires the Spark Cassandra connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


@dataclass(frozen=True)
class CassandraTable:
    """A table in a Cassandra keyspace. ``options`` holds the connector's host and credential settings.

    The integer column ``sequence_by`` is used as each row's write timestamp, so Cassandra keeps the row with the
    highest value even if writes arrive out of order. Set ``format`` to use another compatible connector.
    """

    keyspace: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    sequence_by: str | None = None
    format: str = "org.apache.spark.sql.cassandra"

    def connector_options(self) -> dict[str, str]:
        return {**self.options, "keyspace": self.keyspace, "table": self.table}

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.connector_options()).load()

    def upsert(self, df: DataFrame) -> None:
        options = self.connector_options()
        if self.sequence_by:
            df = df.withColumn("write_time", col(self.sequence_by))
            options["writetime"] = "write_time"
        df.write.format(self.format).options(**options).mode("append").save()
