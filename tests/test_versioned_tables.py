import random
import re

import pytest
from pyspark.sql.functions import lit, raise_error, udf

from marketlake.sources import filesystem, versioned
from marketlake.sources.current import MergeOnReadTable
from marketlake.sources.parquet import ParquetTable
from marketlake.sources.versioned import BatchLog, KeyedTable, StaleWriterError
from tests.support import make_df, get_physical_plan, sorted_rows, settings

COLUMNS = {"key": "bigint", "value": "string", "sequence": "bigint"}


def make_keys_df(spark, *keys):
    return make_df(spark, {"key": "bigint"}, [(key,) for key in keys])


def inject_write_failure(df):
    return df.repartition(2).withColumn(
        "value", raise_error(lit("the writer stops")).cast("string")
    )


def test_upserts_and_deletes_match_reference_dict_across_compaction(spark, tmp_path):
    table, expected, rng = (
        KeyedTable(str(tmp_path), COLUMNS, ["key"], max_folders=3),
        {},
        random.Random(6),
    )
    for step in range(9):
        upserted_keys = rng.sample([None, *range(8)], 3) + (
            list(range(100, 3000)) if step == 0 else []
        )
        deleted_keys = rng.sample([None, *range(8)], 2)
        updates_df = make_df(
            spark, COLUMNS, [(key, f"step {step}") for key in upserted_keys]
        )
        table.upsert(updates_df, replacing=make_keys_df(spark, *deleted_keys))
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        }
        expected |= dict.fromkeys(upserted_keys, f"step {step}")
        assert {
            key: value for key, value, _ in sorted_rows(table.read(spark))
        } == expected

    assert table.superseded_folders(spark)
    assert f"{tmp_path}/steps-0/0000000000-0000000000" not in table.superseded_folders(
        spark
    )
    rows_before = sorted_rows(table.read(spark))
    table.compact(spark)
    assert sorted_rows(table.read(spark)) == rows_before
    assert len(rows_before) == len(expected)
    assert (
        len({file.rpartition("/")[0] for file in table.read(spark).inputFiles()}) == 1
    )


def test_upsert_keeps_highest_sequence_regardless_of_write_order(spark, tmp_path):
    table = KeyedTable(str(tmp_path), COLUMNS, ["key"], sequence_by="sequence")
    table.upsert(
        make_df(
            spark,
            COLUMNS,
            [(1, "newest", 9), (2, "unsequenced", None), (3, "alone", 1)],
        )
    )
    table.upsert(make_df(spark, COLUMNS, [(1, "stale", 4), (2, None, 0)]))
    assert sorted_rows(table.read(spark)) == [
        (1, "newest", 9),
        (2, None, 0),
        (3, "alone", 1),
    ]


def test_versioned_upsert_is_idempotent_and_supports_time_travel(spark, tmp_path):
    table = KeyedTable(str(tmp_path), COLUMNS, ["key"])
    table.upsert(make_df(spark, COLUMNS, [(1, "first"), (2, "first")]), version=0)
    table.upsert(make_df(spark, COLUMNS, [(1, "second")]), version=5)
    table.upsert(make_df(spark, COLUMNS, [(1, "replay")]), version=5)
    assert sorted_rows(table.read(spark, matching=make_keys_df(spark, 1, 1, 7))) == [
        (1, "second", None)
    ]
    assert sorted_rows(table.read(spark, before=5)) == [
        (1, "first", None),
        (2, "first", None),
    ]
    assert sorted_rows(table.read(spark, before=0)) == []


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(str(tmp_path), COLUMNS, ["key"])
    table.upsert(make_df(spark, COLUMNS, [(1, "base")]))
    updates_df = make_df(spark, COLUMNS, [(1, "new"), (2, "new")])
    with pytest.raises(Exception, match="the writer stops"):
        table.upsert(inject_write_failure(updates_df))
    assert sorted_rows(table.read(spark)) == [(1, "base", None)]
    table.upsert(updates_df)
    assert sorted_rows(table.read(spark)) == sorted_rows(updates_df)


def test_batch_log_stores_each_committed_batch_exactly_once(spark, tmp_path):
    log = BatchLog(str(tmp_path), COLUMNS)
    batch_df = make_df(spark, COLUMNS, [(1, "a", 0)])
    assert log.read(spark).isEmpty()
    log.append(batch_df, 0)
    log.append(batch_df, 0)
    with pytest.raises(Exception, match="the writer stops"):
        log.append(inject_write_failure(batch_df), 1)
    assert sorted_rows(log.read(spark)) == [(1, "a", 0)]
    log.append(batch_df, 1)
    assert (
        sorted_rows(log.read(spark))
        == sorted_rows(spark.read.parquet(log.path).drop("batch"))
        == [(1, "a", 0)] * 2
    )


def test_resetting_batch_id_raises_stale_writer_error(spark, tmp_path):
    batch_df = make_df(spark, COLUMNS, [(1, "a", 0)])
    for write_fn in (
        BatchLog(f"{tmp_path}/log", COLUMNS).append,
        KeyedTable(f"{tmp_path}/rows", COLUMNS, ["key"]).upsert,
    ):
        write_fn(batch_df, 0)
        write_fn(batch_df, 1)
        with pytest.raises(StaleWriterError):
            write_fn(batch_df, 0)


def test_small_key_lookup_limits_folder_listing_and_pushes_down_key_ranges(
    spark, tmp_path, monkeypatch, at_scale
):
    monkeypatch.setattr(versioned, "STEPS_PER_SHELF", 2)
    table = KeyedTable(str(tmp_path), COLUMNS, ["key"])
    listed_folders = set()
    original_names_in = filesystem.names_in
    for step in range(9):
        table.upsert(make_df(spark, COLUMNS, [(step * 1_000_000, "value")]))
        if step == 7:
            table.compact(spark)

    monkeypatch.setattr(
        filesystem,
        "names_in",
        lambda session, folder: listed_folders.add(folder)
        or original_names_in(session, folder),
    )
    matched_df = table.read(
        spark, matching=make_keys_df(spark, 1_000_000, 8_000_000, 8_000_001)
    )
    assert sorted_rows(matched_df.select("key")) == [(1_000_000,), (8_000_000,)]
    assert listed_folders == {
        str(tmp_path),
        f"{tmp_path}/steps-6",
        f"{tmp_path}/steps-8",
    }
    assert (
        "And(GreaterThanOrEqual(key,1000000),LessThanOrEqual(key,1000000))"
        in get_physical_plan(matched_df)
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_on_read_prunes_unused_columns(spark, tmp_path, broadcast_limit):
    table = KeyedTable(str(tmp_path), COLUMNS, ["key"])
    table.upsert(
        make_df(spark, COLUMNS, [(1, "old", 9), (2, "old", 9), (None, "old", 9)])
    )
    table.upsert(make_df(spark, COLUMNS, [(1, "new", None), (None, "new", 1)]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        projected_df = table.read(spark).select("key", "sequence")
        assert sorted_rows(projected_df) == [(None, 1), (1, None), (2, 9)]
        read_schemas = re.findall(r"ReadSchema: (.*)", get_physical_plan(projected_df))
    assert read_schemas and not any("value" in schema for schema in read_schemas)


def test_subsequent_upsert_evaluates_input_once_and_is_skipped_only_if_duplicate(
    spark, tmp_path
):
    table = MergeOnReadTable(ParquetTable(f"{tmp_path}/rows"), "key")
    evaluation_count = spark.sparkContext.accumulator(0)
    table.replace(make_df(spark, COLUMNS, [(1, "base"), (2, "base")]))
    table.upsert(make_df(spark, COLUMNS, [(2, "first")]))

    @udf("bigint")
    def track_evaluation(key):
        evaluation_count.add(1)
        return key

    for value, expected_upserts in [("second", 2), ("second", 2), (None, 3)]:
        evaluation_count.value = 0
        table.upsert(
            make_df(spark, COLUMNS, [(2, value), (3, value)]).withColumn(
                "key", track_evaluation("key")
            )
        )
        assert evaluation_count.value == 2
        assert table.state(spark)[1] == expected_upserts
        assert sorted_rows(table.read(spark).drop("sequence")) == [
            (1, "base"),
            (2, value),
            (3, value),
        ]
