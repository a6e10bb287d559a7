import re

import pyarrow.parquet as pq
import pytest

from marketlake import schemas
from marketlake.plans import gold, jobs, pipeline, silver, upkeep
from marketlake.plans.lake import Lake
from marketlake.sources.parquet import ParquetTable
from marketlake.streaming import jobs as streaming
from tests.support import (
    day,
    make_df,
    item,
    message,
    get_physical_plan,
    sorted_rows,
    write_extracts,
)

CUSTOMER_CITY_COLUMNS = {"customer_id": "string", "city": "string"}


@pytest.mark.parametrize(
    "job",
    [
        jobs.merge_customers,
        jobs.merge_order_items,
        jobs.customer_history,
        jobs.refresh_daily_sales,
        jobs.refresh_silver_items,
    ],
)
def test_reapplying_extract_is_idempotent(spark, small_data, tmp_path, job):
    first_result = sorted_rows(job(spark, small_data, str(tmp_path)))
    assert sorted_rows(job(spark, small_data, str(tmp_path))) == first_result


def test_scd2_history_tracks_updates_deletes_and_reinserts(spark, tmp_path):
    january = day("2025-01-31")
    february = day("2025-02-28")
    march = day("2025-03-31")
    extracts = {
        january: [("stays", None), ("moves", "Alba"), ("returns", "Alba")],
        february: [("stays", None), ("moves", None)],
        march: [("stays", None), ("moves", "Alba"), ("returns", "Alba")],
    }
    for as_of, rows in extracts.items():
        history = upkeep.record_extract(
            str(tmp_path),
            make_df(spark, CUSTOMER_CITY_COLUMNS, rows),
            "customer_id",
            as_of,
        )
    assert sorted_rows(history.read(spark)) == [
        ("moves", None, february, march),
        ("moves", "Alba", january, february),
        ("moves", "Alba", march, None),
        ("returns", "Alba", january, february),
        ("returns", "Alba", march, None),
        ("stays", None, january, None),
    ]


def test_third_extract_requires_later_effective_date(spark, tmp_path):
    lake_dir = f"{tmp_path}/lake"
    third_extract_date = day("2026-03-31")
    second_extract_dir, third_extract_dir = (
        write_extracts(
            tmp_path / city,
            customers=[("C1", "Ana", "Alba")],
            customers_later=[("C1", "Ana", city)],
        )
        for city in ("Brix", "Cova")
    )
    jobs.customer_history(spark, second_extract_dir, lake_dir)
    with pytest.raises(ValueError, match="later day"):
        jobs.customer_history(spark, third_extract_dir, lake_dir)
    history_df = jobs.customer_history(
        spark, third_extract_dir, lake_dir, later_day=third_extract_date
    ).select("city", "valid_to")
    assert sorted_rows(history_df) == [
        ("Alba", jobs.LATER_EXTRACT_DAY),
        ("Brix", third_extract_date),
        ("Cova", None),
    ]


def test_incremental_refresh_aggregates_only_affected_dates(
    spark, tmp_path, at_scale, monkeypatch
):
    data_dir = write_extracts(
        tmp_path / "data",
        order_items=[
            item(1, order_date="2025-01-01"),
            item(2, order_date="2025-03-02"),
            item(3, order_date=None),
        ],
        order_items_later=[item(2, order_date="2025-03-03"), item(4, order_date=None)],
    )
    calls, original_daily_sales = [], gold.daily_sales

    def spy_daily_sales(items):
        calls.append(
            (sorted_rows(items.select("order_item_id")), get_physical_plan(items))
        )
        return original_daily_sales(items)

    monkeypatch.setattr(gold, "daily_sales", spy_daily_sales)
    assert sorted_rows(
        jobs.refresh_daily_sales(spark, data_dir, f"{tmp_path}/lake")
    ) == [
        (None, 24.0, 12.0),
        (day("2025-01-01"), 12.0, 12.0),
        (day("2025-03-03"), 12.0, None),
    ]
    item_ids, plan = calls[-1]
    assert item_ids == [(2,), (3,), (4,)]
    assert re.search(r"PartitionFilters: \[_month#\d+ IN \((0,202503|202503,0)\)", plan)


def test_incremental_streaming_and_full_loads_update_same_silver_table_and_reports(
    spark, tmp_path
):
    lake = Lake(f"{tmp_path}/lake")
    initial_items = [item(1), item(2, order_date="2025-03-02")]

    def make_extracts(name: str, **tables) -> str:
        return write_extracts(tmp_path / name, order_items=initial_items, **tables)

    def read_verified_daily_sales() -> dict[int, float]:
        stored_rows = sorted_rows(lake.gold("daily_sales").read(spark))
        assert stored_rows == sorted_rows(jobs.daily_sales(spark, lake.root))
        return {order_date.day: sales for order_date, sales in stored_rows}

    jobs.run_sources_to_gold(spark, make_extracts("none"), lake.root)
    jobs.refresh_daily_sales(
        spark,
        make_extracts("a", order_items_later=[item(3, order_date="2025-03-03")]),
        lake.root,
    )
    assert read_verified_daily_sales() == {1: 12, 2: 12, 3: 12}
    jobs.merge_order_items(
        spark,
        make_extracts("b", order_items_later=[item(3, order_date="2025-03-04")]),
        lake.root,
    )
    streaming.stream_upsert_silver(
        spark, make_extracts("c", item_messages=[message(0, item(2))]), lake.root
    )
    jobs.refresh_daily_sales(
        spark,
        make_extracts("d", order_items_later=[item(1, line_total=98.0)]),
        lake.root,
    )
    assert read_verified_daily_sales() == {1: 112, 4: 12}

    jobs.run_sources_to_gold(spark, make_extracts("none"), lake.root)
    assert read_verified_daily_sales() == {1: 12, 2: 12}
    jobs.refresh_daily_sales(spark, f"{tmp_path}/d", lake.root)
    assert read_verified_daily_sales() == {1: 100, 2: 12}


def test_silver_refresh_upserts_only_ids_from_new_files_and_detects_full_load(
    spark, tmp_path
):
    lake = Lake(str(tmp_path))
    bronze_table = lake.bronze("order_items")
    silver_table = lake.silver("order_items")

    def load_and_verify(write_fn, *rows) -> None:
        write_fn(make_df(spark, schemas.ORDER_ITEMS, rows))
        upkeep.refresh_silver(spark, bronze_table, silver.ORDER_ITEMS, silver_table)
        assert sorted_rows(silver_table.read(spark)) == sorted_rows(
            silver.ORDER_ITEMS.clean(bronze_table.read(spark))
        )

    load_and_verify(bronze_table.append, item(1), item(2, quantity=5), item(3))
    load_and_verify(
        bronze_table.append, item(2), item(3, quantity=9), item(4), item(None)
    )
    upserted_df = silver_table.matching(silver_table.upserted_ids(spark, since=0))
    assert sorted_rows(upserted_df.select("order_item_id", "quantity")) == [
        (2, 5),
        (3, 9),
        (4, 1),
    ]
    load_and_verify(bronze_table.append, item(3, quantity=7))
    assert sorted_rows(silver_table.upserted_ids(spark, since=1)) == []
    load_and_verify(bronze_table.replace, item(2), item(5))


def test_corrections_are_published_to_given_catalog_database(spark, tmp_path):
    data_dir = write_extracts(
        tmp_path,
        order_items=[item(1)],
        item_messages=[message(0, item(1, line_total=1.0))],
    )
    runs_df = jobs.run_corrections_to_gold(
        spark, data_dir, catalog_database="corrected_reports"
    )
    assert sorted_rows(runs_df.select("run_no", "measure")) == [
        (0, 12.0),
        (1, 12.0),
        (2, 12.0),
        (3, 3.0),
    ]
    assert sorted_rows(spark.table("corrected_reports.daily_sales")) == [
        (day("2025-03-01"), 3.0)
    ]


def test_interrupted_erasure_completes_on_retry_and_removes_customer_from_all_files(
    spark, tmp_path, monkeypatch
):
    data_dir = write_extracts(
        tmp_path / "data",
        customers=[("C1", "Ana"), ("closed", "closed too"), (None, "Cy")],
        customers_later=[("C1", "Ana")],
        order_items=[
            item(1),
            item(2, customer_id="closed"),
            item(3, customer_id="unknown"),
        ],
        order_headers=[(1, "closed")],
    )
    lake = Lake(f"{tmp_path}/lake")
    original_replace = ParquetTable.replace
    jobs.run_sources_to_gold(spark, data_dir, lake.root)
    correction_df = silver.ORDER_ITEMS.clean(
        make_df(spark, schemas.ORDER_ITEMS, [item(2, customer_id="closed")])
    )
    pipeline.apply_corrections(spark, {"order_items": correction_df}, lake)

    def fail_on_bronze_customers(table, df):
        if table == lake.bronze("customers"):
            raise OSError("the job stops")
        original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="the job stops"):
        patch.setattr(ParquetTable, "replace", fail_on_bronze_customers)
        jobs.erase_closed_customers(spark, data_dir, lake.root)
    remaining_df = jobs.erase_closed_customers(spark, data_dir, lake.root)
    assert sorted_rows(remaining_df.filter("layer = 'bronze'").drop("layer")) == [
        ("customers", None, 1),
        ("customers", "C1", 1),
        ("order_headers", None, 1),
        ("order_items", None, 1),
        ("order_items", "C1", 1),
        ("order_items", "unknown", 1),
    ]
    assert sorted_rows(lake.gold("daily_sales").read(spark)) == [
        (day("2025-03-01"), 36.0)
    ]
    for file in (tmp_path / "lake").rglob("*.parquet"):
        assert "closed" not in str(pq.ParquetFile(file).read().to_pylist())
