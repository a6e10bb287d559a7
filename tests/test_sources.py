"""Tests for data sources and sinks. All hosts and passwords are fictitious."""

import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from marketlake import schemas, workspace
from marketlake.plans import jobs
from marketlake.sources import filesystem
from marketlake.sources.cassandra import CassandraTable
from marketlake.sources.csv_exports import CsvFiles, infer_export_types
from marketlake.sources.parquet import ParquetTable
from marketlake.sources.topics import FolderTopic, KafkaTopic, kafka_envelopes
from tests.support import (
    EXTRACT_COLUMNS,
    day,
    make_df,
    item,
    sorted_rows,
    sent_at,
    write_extracts,
)


def test_csv_with_explicit_schema_preserves_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'phone,name,count,flag\r\n0012," A, ""B"" \\",x,1\r\n\r\n,short\r\n'
    )
    (tmp_path / "b.csv").write_bytes(b"phone,name,count,flag\n7,long,2,false,extra\n")
    schema = {"phone": "string", "name": "string", "count": "int", "flag": "boolean"}
    assert sorted_rows(CsvFiles(str(tmp_path), schema).read(spark)) == [
        (None, "short", None, None),
        ("0012", ' A, "B" \\', None, True),
        ("7", "long", 2, False),
    ]


def test_csv_read_fails_when_header_does_not_match_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,phone\nAna,0012\n")
    with pytest.raises(Exception, match="(?s)header does not conform|FAILED_READ_FILE"):
        CsvFiles(str(tmp_path), {"phone": "string", "name": "string"}).read(
            spark
        ).collect()


def test_csv_schema_inference_keeps_phone_numbers_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'phone,count,price,on,at,note,unused\n12,-3,1,2025-03-01,2025-03-01,"two\nlines",\n'
        "0012,,2.5e1,,2025-03-01 10:30:00,,\n"
    )
    df = CsvFiles(str(tmp_path), multiline=True).read(spark)
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "bigint",
        "double",
        "date",
        "timestamp",
        "string",
        "string",
    ]
    assert sorted_rows(df) == [
        ("0012", None, 25.0, None, datetime.datetime(2025, 3, 1, 10, 30), None, None),
        (
            "12",
            -3,
            1.0,
            day("2025-03-01"),
            datetime.datetime(2025, 3, 1),
            "two\nlines",
            None,
        ),
    ]


def test_schema_inference_falls_back_to_string_on_invalid_value_in_any_file(spark):
    lines = [
        ("b.csv", 1, "things", "other,names"),
        ("b.csv", 2, "things", "1234567890123456789,2025-02-30,2025-03-01 24:00:00"),
        ("a.csv", 1, "things", 'id,"on, day",at,empty\r'),
        ("a.csv", 2, "things", "1,2025-03-01,2025-03-01 10:00:00,,extra\r"),
    ]
    assert sorted_rows(
        infer_export_types(make_df(spark, EXTRACT_COLUMNS["csv_lines"], lines))
    ) == [
        ("things", 1, "id", 2, "string"),
        ("things", 2, "on, day", 2, "string"),
        ("things", 3, "at", 2, "string"),
        ("things", 4, "empty", 0, "string"),
    ]


def test_append_returns_only_new_rows_and_writes_nothing_for_empty_input(
    spark, tmp_path
):
    table = ParquetTable(f"{tmp_path}/with space", partition_by=["odd"])
    assert not table.exists(spark)
    df = spark.range(4).withColumn("odd", col("id") % 2)
    table.append(df.filter("id < 2"))
    assert sorted_rows(table.append(df.filter("id >= 2"))) == [(2, 0), (3, 1)]
    files_before = sorted(tmp_path.rglob("*"))
    assert table.append(df.filter("id < 0")).isEmpty()
    assert sorted(tmp_path.rglob("*")) == files_before
    assert table.read(spark).count() == 4


def test_folder_topic_assigns_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for payload in (b"first", b"second"):
        topic.publish(
            spark.range(0, 3, numPartitions=2).select(lit(payload).alias("payload"))
        )
    assert [payload for _, _, payload in sorted_rows(topic.read(spark))] == [
        b"first"
    ] * 3 + [b"second"] * 3
    assert topic.read(spark).select("msg_offset").distinct().count() == 6


def test_kafka_options_and_offsets(spark):
    topic = KafkaTopic("broker.example:9092", "items", {"maxOffsetsPerTrigger": "10"})
    assert topic.source_options("latest") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "items",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10",
    }
    assert (
        topic.sink_options().items() >= {"topic": "items", "kafka.acks": "all"}.items()
    )

    schema = {
        "partition": "int",
        "offset": "bigint",
        "value": "binary",
        "timestamp": "timestamp",
    }
    envelopes_df = kafka_envelopes(
        make_df(spark, schema, [(0, 5, b"a"), (1, 5, b"b"), (0, 6, b"c")])
    )
    assert dict(envelopes_df.dtypes) == schemas.ENVELOPE
    assert [payload for _, _, payload in sorted_rows(envelopes_df)] == [
        b"a",
        b"b",
        b"c",
    ]


def test_unkeyed_topic_orders_messages_by_timestamp_across_partitions(spark):
    schema = {
        "partition": "int",
        "offset": "bigint",
        "value": "binary",
        "timestamp": "timestamp",
    }
    records_df = make_df(
        spark, schema, [(0, 90_000, b"sale", sent_at(0)), (1, 3, b"refund", sent_at(1))]
    )
    assert [payload for _, _, payload in sorted_rows(kafka_envelopes(records_df))] == [
        b"sale",
        b"refund",
    ]


def test_keyed_topic_preserves_partition_order_regardless_of_timestamp(spark):
    schema = {
        "partition": "int",
        "offset": "bigint",
        "value": "binary",
        "timestamp": "timestamp",
    }
    records_df = make_df(
        spark, schema, [(0, 3, b"sale", sent_at(1)), (0, 4, b"refund", sent_at(0))]
    )
    assert [
        payload
        for _, _, payload in sorted_rows(kafka_envelopes(records_df, keyed=True))
    ] == [b"sale", b"refund"]


def test_schema_inference_includes_unnamed_columns(spark, tmp_path):
    lines = [
        ("a.csv", 1, "things", ',"b,x",,d,'),
        ("a.csv", 2, "things", "1,x,2.5,2025-03-01,,extra"),
    ]
    assert sorted_rows(
        jobs.infer_csv_schema(spark, write_extracts(tmp_path, csv_lines=lines)).drop(
            "entity"
        )
    ) == [
        (1, None, 1, "integer"),
        (2, "b,x", 1, "string"),
        (3, None, 1, "double"),
        (4, "d", 1, "date"),
        (5, None, 0, "string"),
    ]


def test_cassandra_upsert_uses_sequence_as_write_time(spark, tmp_path):
    store = CassandraTable(
        "shop", "items", {"path": str(tmp_path)}, sequence_by="id", format="parquet"
    )
    assert (
        store.connector_options().items()
        >= {"keyspace": "shop", "table": "items"}.items()
    )
    store.upsert(spark.range(2))
    assert sorted_rows(store.read(spark).select("id", "write_time")) == [(0, 0), (1, 1)]


def test_preview_returns_ten_unmodified_rows_from_given_store(spark, small_data):
    store = CassandraTable(
        "shop", "users", {"path": f"{small_data}/app_users.parquet"}, format="parquet"
    )
    for preview_df in (
        jobs.preview_users(spark, small_data),
        jobs.preview_users(spark, "unused", store),
    ):
        assert preview_df.count() == 10
        assert preview_df.exceptAll(store.read(spark)).isEmpty()


def test_working_folders_are_unique_and_under_shared_root(spark, tmp_path):
    first_path, second_path = (workspace.new_folder(spark, "trial") for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(workspace.shared_root(spark))
    with pytest.raises(FileExistsError):
        filesystem.make_temporary(spark, str(tmp_path))


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(cluster_session)
