import pytest
from pyspark.sql.functions import lit, raise_error, to_date

from marketlake import schemas
from marketlake.operators.incremental import filter_after_watermark
from marketlake.plans import jobs, pipeline, silver
from marketlake.plans.gold import REPORTS
from marketlake.plans.lake import Lake
from marketlake.sources import parquet
from marketlake.sources.extracts import Extracts
from marketlake.sources.parquet import ParquetTable
from tests.support import make_df, item, get_physical_plan, sorted_rows

STORED_ITEMS = [
    item(1, order_date="2025-03-01"),
    item(2, order_date=" 2025-3-5 "),
    item(None, order_date="unknown"),
]
INCOMING_ITEMS = {
    "again": item(2, order_date="2025-03-05"),
    "late": item(3, order_date="2025-03-05T23:00"),
    "newer": item(4, order_date="2025-03-06"),
    "older": item(5, order_date="2025-03-02"),
    "undated": item(6, order_date=None),
    "without id": item(None, order_date="2025-03-07"),
}


def make_incoming_df(spark):
    return make_df(
        spark,
        schemas.ORDER_ITEMS,
        [row | {"product_id": label} for label, row in INCOMING_ITEMS.items()],
    )


def collect_labels(df) -> list[str]:
    return sorted(row.product_id for row in df.collect())


def bronze_items(spark, tmp_path, rows) -> ParquetTable:
    table = Lake(str(tmp_path)).bronze("order_items")
    table.replace(make_df(spark, schemas.ORDER_ITEMS, rows))
    return table


def read_layers(spark, lake: Lake) -> list:
    tables = [
        *map(lake.bronze, silver.RULES),
        *map(lake.silver, silver.RULES),
        *map(lake.gold, REPORTS),
    ]
    return [sorted_rows(table.read(spark)) for table in tables]


def test_watermark_filter_is_pushed_down_for_date_typed_column(spark, tmp_path):
    source_df = ParquetTable(str(tmp_path)).store(
        make_incoming_df(spark).withColumn("order_date", to_date("order_date"))
    )
    increment_df = filter_after_watermark(
        source_df, make_df(spark, schemas.ORDER_ITEMS, STORED_ITEMS), "order_date"
    )
    assert "GreaterThan(order_date,2025-03-05)" in get_physical_plan(increment_df)


def test_replace_leaves_complete_table_when_either_write_fails(
    spark, tmp_path, monkeypatch
):
    table = bronze_items(spark, tmp_path, STORED_ITEMS)
    original_write_folder = parquet.write_folder

    def inject_failure(df):
        return df.withColumn(
            "product_id", raise_error(lit("the writer stops")).cast("string")
        )

    with pytest.raises(Exception, match="the writer stops"):
        table.replace(inject_failure(make_incoming_df(spark).repartition(2)))
    assert table.read(spark).count() == len(STORED_ITEMS)

    def fail_on_target_write(df, folder, partition_by=()):
        original_write_folder(
            inject_failure(df) if folder == table.path else df, folder, partition_by
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the writer stops"
    ):
        patch.setattr(parquet, "write_folder", fail_on_target_write)
        table.replace(make_incoming_df(spark))
    assert collect_labels(table.read(spark)) == sorted(INCOMING_ITEMS)
    table.replace(table.read(spark).filter("product_id = 'late'"))
    assert collect_labels(spark.read.parquet(table.path)) == ["late"]
    assert [folder.name for folder in (tmp_path / "bronze").iterdir()] == [
        "order_items"
    ]


def test_failed_stage_aborts_pipeline_and_restart_matches_clean_run(
    spark, small_data, tmp_path
):
    sources = {
        entity: Extracts(spark, small_data).source(entity) for entity in silver.RULES
    }
    clean_lake = Lake(f"{tmp_path}/clean")
    restarted_lake = Lake(f"{tmp_path}/restarted")
    pipeline.run(spark, sources, clean_lake)

    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        pipeline.run(
            spark,
            sources | {"sellers": ParquetTable(f"{tmp_path}/nowhere")},
            restarted_lake,
        )
    assert not (tmp_path / "restarted" / "silver").exists()
    pipeline.run(spark, sources, restarted_lake, ["bronze", "silver"])
    pipeline.run(spark, {}, restarted_lake, ["silver", "gold"])
    assert read_layers(spark, restarted_lake) == read_layers(spark, clean_lake)


def test_incremental_run_is_idempotent(spark, small_data, tmp_path):
    jobs.run_increment_to_gold(spark, small_data, str(tmp_path))
    first_run_layers = read_layers(spark, Lake(str(tmp_path)))
    jobs.run_increment_to_gold(spark, small_data, str(tmp_path))
    assert read_layers(spark, Lake(str(tmp_path))) == first_run_layers


def test_pipeline_rejects_unknown_stages_and_rules(spark, tmp_path):
    with pytest.raises(ValueError, match="platinum"):
        pipeline.run(spark, {}, Lake(str(tmp_path)), ["platinum"])
    with pytest.raises(ValueError, match="guess"):
        pipeline.run(spark, {}, Lake(str(tmp_path)), item_rule="guess")
