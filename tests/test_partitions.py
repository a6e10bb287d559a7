"""Tests for jobs that read the archive of a multi-partition topic."""

from marketlake.quality.partitions import daily_health
from marketlake.schemas import PARTITION_RECORD
from marketlake.streaming.jobs import stream_partitions_to_store
from tests.support import day, make_df, item, record, sorted_rows

DAY, YEAR = 24 * 60, 365 * 24 * 60


def test_keeps_last_sent_message_despite_late_arrivals_clock_skew_and_restarts(
    spark, tmp_path
):
    def make_refund(order_item_id: int) -> dict:
        return item(order_item_id, item_status="Refunded")

    def ingest_and_get_statuses(*records: dict) -> list[tuple]:
        make_df(spark, PARTITION_RECORD, records).write.parquet(
            f"{tmp_path}/topic_records.parquet", "append"
        )
        stored_df = stream_partitions_to_store(spark, str(tmp_path), f"{tmp_path}/lake")
        return sorted_rows(stored_df.select("order_item_id", "item_status"))

    future_dated_sale = record(0, 901, item(2), 3 * YEAR, delay=5 - 3 * YEAR)
    first_run = ingest_and_get_statuses(
        record(1, 4, make_refund(1), 30), future_dated_sale, record(0, 902, item(3), 10)
    )
    assert first_run == [(1, "Refunded"), (2, "Completed"), (3, "Completed")]

    delayed_sale = record(0, 903, item(1), 0, delay=2 * DAY)
    backdated_refund = record(2, 0, make_refund(3), -9 * YEAR, delay=9 * YEAR + 50)
    second_run = ingest_and_get_statuses(
        delayed_sale, record(1, 5, make_refund(2), 40), backdated_refund
    )
    assert second_run == [(1, "Refunded"), (2, "Refunded"), (3, "Refunded")]


def test_stall_spanning_midnight_is_reported_on_backlog_arrival_date(spark):
    records = [
        record(0, 1, None, DAY - 100),
        record(0, 2, None, DAY - 90, delay=120),
        record(0, 3, None, DAY + 29.5, delay=0.5),
        record(0, 4, None, DAY + 35, delay=-4),
        record(1, 1, None, DAY - YEAR, delay=YEAR),
    ]
    assert sorted_rows(daily_health(make_df(spark, PARTITION_RECORD, records))) == [
        (day("2025-03-01"), 0, 1, 0, 0, 0.0, 0, 1.0),
        (day("2025-03-02"), 0, 3, 1, 1, 7200.0, 129, 0.75),
        (day("2025-03-02"), 1, 1, 0, 1, None, 0, 0.25),
    ]
