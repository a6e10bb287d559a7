"""Tests for ``KafkaTopic`` using a fake Spark Kafka connector that stores each topic in a local file."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from marketlake.schemas import ITEM_MESSAGE
from marketlake.sources.topics import KafkaTopic
from marketlake.streaming.consumer import Consumer
from marketlake.streaming.landing import LandingJob
from marketlake.streaming.messages import parse_raw_fields, encode
from tests.support import make_df, item, sorted_rows


@pytest.fixture(scope="module", autouse=True)
def connector(spark) -> None:
    class FakeTopicLog(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.file = Path(
                options["kafka.bootstrap.servers"],
                options.get("subscribe") or options["topic"],
            )

        def read(self, partition):
            values = self.file.read_bytes().splitlines()
            return iter(
                [
                    (value, 0, offset, datetime.datetime(2025, 3, 1))
                    for offset, value in enumerate(values)
                ]
            )

        def write(self, rows):
            with self.file.open("ab") as log_file:
                log_file.writelines(row.value + b"\n" for row in rows)
            return WriterCommitMessage()

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.log = FakeTopicLog(options)
            self.from_start = {"earliest": True, "latest": False}[
                options["startingOffsets"]
            ]

        def initialOffset(self):
            return {"next": 0 if self.from_start else len(list(self.log.read(None)))}

        def read(self, start):
            records = list(self.log.read(None))
            return iter(records[start["next"] :]), {"next": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(list(self.log.read(None))[start["next"] : end["next"]])

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return FakeTopicLog(self.options)

        def writer(self, schema, overwrite):
            return FakeTopicLog(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

    spark.dataSource.register(FakeKafkaDataSource)


@pytest.mark.parametrize(
    ("from_now", "landed"), [(False, [(1,), (2,)]), (True, [(2,)])]
)
def test_lands_published_items_from_earliest_or_latest_offset(
    spark, tmp_path, from_now, landed
):
    topic = KafkaTopic(str(tmp_path), "items", format="kafka_stand_in")
    landing = LandingJob(f"{tmp_path}/landing")
    consumer = Consumer(f"{tmp_path}/checkpoint", every="100 milliseconds")
    topic.publish(encode(make_df(spark, ITEM_MESSAGE, [item(1)])))

    query = landing.start(
        topic.follow(spark, consumer.checkpoint) if from_now else topic.stream(spark),
        consumer,
    )
    try:
        query.processAllAvailable()
        topic.publish(encode(make_df(spark, ITEM_MESSAGE, [item(2)])))
        query.processAllAvailable()
    finally:
        query.stop()

    assert sorted_rows(landing.table.read(spark).select("order_item_id")) == landed
    assert sorted_rows(parse_raw_fields(topic.read(spark)).select("order_item_id")) == [
        (1,),
        (2,),
    ]
