import random
import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlake import schemas
from marketlake.definitions import definition
from marketlake.plans import upkeep
from marketlake.plans.lake import Lake
from marketlake.plans.silver import Tables
from marketlake.sources.parquet import LandingTable, ParquetTable
from marketlake.sources.topics import FolderTopic
from marketlake.streaming.consumer import LIVE_TRIGGER_INTERVAL, Consumer
from marketlake.streaming.streams import STREAMS, Site
from tests.support import (
    arrow_table,
    assert_same_result,
    day,
    item,
    message,
    sorted_rows,
    run_sql,
    sent_at,
    settings,
    write_extracts,
)

FINAL_STATES = {
    "landing": "land_item_stream",
    "landing_by_date": "land_item_stream",
    "quarantine": "quarantine_bad_messages",
    "distinct_messages": "stream_drop_redeliveries",
    "item_store": "stream_to_keyed_store",
    "silver_items": "stream_upsert_silver",
    "daily_sales": "stream_daily_sales",
    "seller_sales": "stream_seller_sales",
    "high_return_products": "stream_high_return_products",
    "traffic": "stream_traffic_windows",
    "refund_matches": "stream_refund_matches",
    "sessions": "stream_customer_sessions",
}


class StreamHarness:
    """Run a streaming query against a test topic, restarting the query on each `deliver` call."""

    def __init__(self, spark, name: str, folder: Path, data_dir: str):
        self.spark, self.folder = spark, folder
        self.topic = FolderTopic(f"{folder}/topic")
        self.consumer = Consumer(f"{folder}/checkpoint")
        self.keeper = STREAMS[name](
            Site(Lake(f"{folder}/lake"), Tables.open(spark, data_dir))
        )

    def send(self, messages: list[dict] | pa.Table) -> None:
        topic_dir = Path(self.topic.path)
        topic_dir.mkdir(exist_ok=True)
        table = (
            messages
            if isinstance(messages, pa.Table)
            else arrow_table(schemas.ENVELOPE, messages)
        )
        pq.write_table(
            table, topic_dir / f"part-{len(list(topic_dir.iterdir()))}.parquet"
        )

    def run(self) -> list[tuple]:
        self.keeper.start(
            self.topic.stream(self.spark), self.consumer
        ).awaitTermination()
        return sorted_rows(self.keeper.table.read(self.spark))

    def deliver(self, *messages: dict) -> list[tuple]:
        self.send(list(messages))
        return self.run()

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.consumer.checkpoint, "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def trial(spark, tmp_path):
    data_dir = write_extracts(
        tmp_path / "data",
        products=[("P1", "Lamp", None, "S1")],
        sellers=[("S1", "Shop")],
    )
    return lambda name: StreamHarness(spark, name, tmp_path, data_dir)


@pytest.mark.parametrize("name", FINAL_STATES)
def test_final_state_is_independent_of_batch_order_restarts_and_replays(
    spark, awkward_data, tmp_path, name
):
    messages = pq.read_table(f"{awkward_data}/item_messages.parquet")
    shuffled_indices = random.Random(name).sample(range(len(messages)), len(messages))
    stream = StreamHarness(spark, name, tmp_path, awkward_data)
    for batch_index in range(3):
        stream.send(messages.take(shuffled_indices[batch_index::3]))
        stream.run()
        if batch_index == 1:
            stream.forget_last_commit()
    stream.run()
    assert_same_result(
        stream.keeper.table.read(spark),
        run_sql(definition(FINAL_STATES[name]), awkward_data),
    )


def test_stream_with_trigger_interval_stays_active_and_processes_new_messages(
    spark, trial
):
    stream = trial("landing")
    query = stream.keeper.start(
        stream.topic.stream(spark),
        Consumer(stream.consumer.checkpoint, LIVE_TRIGGER_INTERVAL),
    )
    try:
        for _ in range(2):
            stream.topic.publish(spark.sql("SELECT CAST('{}' AS BINARY) AS payload"))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert stream.keeper.table.read(spark).count() == 2


def test_follow_skips_initial_backlog_but_reads_messages_sent_during_downtime(
    spark, trial
):
    stream = trial("landing")
    for offset in range(3):
        stream.send([message(offset, item(offset))])
        stream.keeper.start(
            stream.topic.follow(spark, stream.consumer.checkpoint), stream.consumer
        ).awaitTermination()
    assert sorted_rows(stream.keeper.table.read(spark).select("msg_offset")) == [
        (1,),
        (2,),
    ]


def test_landing_table_ignores_uncommitted_files(spark, trial, tmp_path):
    stream = trial("landing")
    landed_rows = stream.deliver(message(0, item(1)))
    (file,) = Path(stream.keeper.path).glob("part-*")
    shutil.copy(file, file.with_name("part-00001-stray.snappy.parquet"))
    assert sorted_rows(stream.keeper.table.read(spark)) == landed_rows
    with pytest.raises(FileNotFoundError):
        LandingTable(f"{tmp_path}/topic").read(spark)


def test_landing_by_date_writes_daily_partitions_and_default_partition_for_nulls(trial):
    stream = trial("landing_by_date")
    stream.deliver(
        message(0, item(1)),
        message(1, item(2, order_date="2020-01-01")),
        message(2, None),
    )
    partition_values = sorted(
        folder.name.removeprefix("order_date=")
        for folder in Path(stream.keeper.path).glob("order_date=*")
    )
    assert partition_values == [
        "2020-01-01",
        "2025-03-01",
        "__HIVE_DEFAULT_PARTITION__",
    ]


def test_landing_by_date_splits_large_partitions_and_coalesces_small_ones(spark, trial):
    stream = trial("landing_by_date")
    for file_index in range(4):
        busy_day_messages = [
            message(1000 * file_index + item_id, item(item_id))
            for item_id in range(1, 1000)
        ]
        stream.send(
            [
                message(1000 * file_index, item(0, order_date="2020-01-01")),
                *busy_day_messages,
            ]
        )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(spark, small_partition_conf):
        assert len(stream.run()) == 4000
    file_counts = Counter(
        file.parent.name for file in Path(stream.keeper.path).glob("*/part-*")
    )
    assert (
        file_counts["order_date=2020-01-01"] == 1 < file_counts["order_date=2025-03-01"]
    )


def test_compaction_reduces_file_count_without_breaking_stream(spark, trial, tmp_path):
    stream = trial("landing")
    target = ParquetTable(f"{tmp_path}/compacted")
    for offset in range(4):
        landed_rows = stream.deliver(message(offset, item(1)))
    compacted_df = upkeep.compact_landing(spark, stream.keeper.table, target)
    assert (sorted_rows(compacted_df), len(compacted_df.inputFiles())) == (
        landed_rows,
        1,
    )

    landed_bytes = sum(
        file.stat().st_size for file in Path(stream.keeper.path).glob("part-*")
    )
    two_file_df = upkeep.compact_landing(
        spark, stream.keeper.table, target, landed_bytes // 2 + 1
    )
    assert (sorted_rows(two_file_df), len(two_file_df.inputFiles())) == (landed_rows, 2)
    assert len(stream.deliver(message(9, None))) == 5
    with pytest.raises(ValueError, match="own folder"):
        upkeep.compact_landing(
            spark, stream.keeper.table, ParquetTable(stream.keeper.path)
        )


def test_compaction_splits_large_file_then_appends_incrementally(
    spark, trial, tmp_path
):
    stream = trial("landing")
    landed_rows = stream.deliver(
        *(message(offset, item(offset)) for offset in range(2_000))
    )
    (file,) = Path(stream.keeper.path).glob("part-*")
    target = ParquetTable(f"{tmp_path}/compacted")
    target_file_bytes = file.stat().st_size // 3 + 1
    compacted_df = upkeep.compact_landing(
        spark, stream.keeper.table, target, target_file_bytes
    )
    assert (sorted_rows(compacted_df), len(compacted_df.inputFiles())) == (
        landed_rows,
        3,
    )

    landed_rows = stream.deliver(message(5_000, item(1)))
    updated_df = upkeep.compact_landing(
        spark, stream.keeper.table, target, target_file_bytes
    )
    assert sorted_rows(updated_df) == landed_rows
    assert set(compacted_df.inputFiles()) < set(updated_df.inputFiles())


def test_every_message_is_either_landed_or_quarantined(spark, trial):
    stream = trial("quarantine")
    assert stream.deliver(message(0, item(1)), message(1, b"ping")) == [
        (1, "not_json_object", b"ping")
    ]
    assert sorted_rows(
        stream.keeper.landed.read(spark).select("msg_offset", "order_item_id")
    ) == [(0, 1)]


def test_daily_sales_apply_date_corrections_and_ignore_stale_messages(trial):
    stream = trial("daily_sales")
    assert stream.deliver(message(1, item(1))) == [(day("2025-03-01"), 1, 12.0)]
    assert stream.deliver(message(5, item(1, order_date="", line_total=None))) == [
        (None, 1, None)
    ]
    assert stream.deliver(message(3, item(1, line_total=99.0))) == [(None, 1, None)]


def test_report_recovers_after_batch_fails_between_table_writes(trial, monkeypatch):
    stream = trial("seller_sales")
    assert stream.deliver(message(0, item(1))) == [("S1", "Shop", 1, 10.0, 0.0)]
    with monkeypatch.context() as patch:
        patch.setattr(type(stream.keeper), "present", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            stream.deliver(message(1, item(1, item_status="Refunded")))
    assert stream.run() == [("S1", "Shop", 1, 0.0, 10.0)]


def test_seller_sales_include_items_once_late_arriving_product_reaches_silver(
    trial, tmp_path
):
    stream = trial("seller_sales")
    assert stream.deliver(message(0, item(1, product_id="P2"))) == []
    products = [("P1", "Lamp", None, "S1"), ("P2", "Desk", None, "S2")]
    write_extracts(
        tmp_path / "data", products=products, sellers=[("S1", "Shop"), ("S2", "Other")]
    )
    assert stream.deliver(message(1, item(2))) == [
        ("S1", "Shop", 1, 10.0, 0.0),
        ("S2", "Other", 1, 10.0, 0.0),
    ]


def test_high_return_report_adds_and_removes_product_as_return_rate_changes(trial):
    stream = trial("high_return_products")
    assert stream.deliver(message(0, item(1, item_status="Refunded"))) == [
        ("P1", "Lamp", 1, 1, 100.0)
    ]
    assert stream.deliver(message(1, item(2))) == []


def test_late_message_merges_two_sessions(trial):
    stream = trial("sessions")
    earlier_session = ("C1", sent_at(-200), sent_at(-200), 1, 1)
    assert stream.deliver(
        *(message(minute, item(1), minute) for minute in (-200, 0, 60))
    ) == [
        earlier_session,
        ("C1", sent_at(0), sent_at(0), 1, 1),
        ("C1", sent_at(60), sent_at(60), 1, 1),
    ]
    assert stream.deliver(message(99, item(2, order_id=2), 30)) == [
        earlier_session,
        ("C1", sent_at(0), sent_at(60), 3, 2),
    ]


def test_refund_matches_sale_within_two_weeks_inclusive(spark, trial):
    stream = trial("refund_matches")
    refund = item(1, item_status="Refunded")
    stream.deliver(
        message(1, refund, 0),
        message(2, refund, 336 * 60),
        message(3, refund, 336 * 60 + 0.001),
    )
    assert stream.deliver(message(0, item(1), 0)) == [(0, 2, 1, 336.0, 10.0)]
    assert stream.keeper.events.written(spark).count() == 4


@pytest.mark.parametrize("cuts", [(), (6, 9)])
def test_hourly_window_is_emitted_once_after_watermark_regardless_of_batch_boundaries(
    spark, trial, cuts
):
    five_years_in_minutes = 5 * 365 * 24 * 60
    sales = [
        (1, 10),
        (2, five_years_in_minutes),
        (3, 59),
        (1, 5),
        (4, 179),
        (5, 180),
        (6, 181),
        (7, 182),
        (8, 30),
        (9, 61),
    ]
    sales += [(10, 300), (11, 300), (12, 300), (13, 179)]
    messages = [
        message(offset, item(item_id), minutes)
        for offset, (item_id, minutes) in enumerate(sales)
    ]
    first_hour = [(sent_at(0), 2, 24.0)]
    expected_by_batch_end = {
        6: [],
        9: first_hour,
        None: [*first_hour, (sent_at(60), 1, 12.0), (sent_at(120), 1, 12.0)],
    }

    stream = trial("hourly_sales")
    for start, end in zip((0, *cuts), (*cuts, None)):
        assert stream.deliver(*messages[start:end]) == expected_by_batch_end[end]
        stream.forget_last_commit()
    assert sorted_rows(stream.keeper.late.read(spark)) == [
        (8, 8, sent_at(30), 12),
        (13, 13, sent_at(179), 12),
    ]
