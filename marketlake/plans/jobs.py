"""Ingestion, cleaning, reporting and maintenance jobs over a directory of extracts.

Jobs that persist tables write to the lake at ``lake_dir``, or to a new temporary lake, and return the data read back
from it. Report jobs also accept a lake as ``data_dir``, in which case they read its silver tables.
"""

import datetime
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from marketlake.operators.changes import diff_snapshots
from marketlake.operators.combine import align_to_schema, union_with_source
from marketlake.operators.dedup import deduplicate_by_key
from marketlake.operators.joins import join_on
from marketlake.plans import (
    bronze,
    enrich,
    erasure,
    gold,
    pipeline,
    publish,
    silver,
    upkeep,
)
from marketlake.plans.lake import Lake
from marketlake.plans.silver import Tables
from marketlake.sources.catalog import temporary_database
from marketlake.sources.csv_exports import infer_export_types
from marketlake.sources.current import MergeOnReadTable
from marketlake.sources.database import Database
from marketlake.sources.extracts import Extracts
from marketlake.sources.parquet import LandedItems
from marketlake.sources.protocols import DataFrameSource, Source
from marketlake.streaming.jobs import run_stream_until_caught_up
from marketlake.streaming.messages import decode, silver_items
from marketlake.workspace import materialize

PREVIEW_ROWS = 10

# Snapshot dates of the first and later extracts.
FIRST_EXTRACT_DAY = datetime.date(2025, 9, 30)
LATER_EXTRACT_DAY = datetime.date(2025, 12, 31)

SALES_BY_SELLER_TYPE = """
WITH listings AS (
    SELECT product_id, seller_type, category FROM silver_products JOIN silver_sellers USING (seller_id)
),
lines AS (
    SELECT product_id, customer_id, count(*) AS items, sum(line_total) AS sales
    FROM silver_order_items
    WHERE item_status = 'Completed'
    GROUP BY product_id, customer_id
),
purchases AS (
    SELECT seller_type, category, customer_id, sum(items) AS items, sum(sales) AS sales
    FROM lines JOIN listings USING (product_id)
    GROUP BY seller_type, category, customer_id
)
SELECT seller_type, category, sum(items) AS item_count, count(*) AS buyers,
    CAST(coalesce(sum(sales), 0) AS DOUBLE) AS total_sales
FROM purchases JOIN silver_customers USING (customer_id)
GROUP BY seller_type, category
"""


def read_sellers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seller export with an explicit schema to preserve leading zeros in phone numbers."""
    return Extracts(spark, data_dir).csv_export("sellers")


def read_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product export, preserving long, quoted and non-Latin names."""
    return Extracts(spark, data_dir).csv_export("products")


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV export from all of its values."""
    return infer_export_types(Extracts(spark, data_dir).table("csv_lines"))


def preview_users(
    spark: SparkSession, data_dir: str, store: Source | None = None
) -> DataFrame:
    """Return ten rows from the user store, or its extract, to check connectivity and schema."""
    return (
        (store or Extracts(spark, data_dir).source("app_users"))
        .read(spark)
        .limit(PREVIEW_ROWS)
    )


def union_item_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the order items from both database extracts and the topic, aligned to the stream's landing schema."""
    extracts = Extracts(spark, data_dir)
    topic_df = decode(extracts.item_topic().read(spark), keep=())
    extract_dfs = {
        name: align_to_schema(extracts.table(name), dict(topic_df.dtypes))
        for name in ("order_items", "order_items_later")
    }
    return union_with_source(extract_dfs | {"item_messages": topic_df}, "source_table")


def full_load_bronze(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Snapshot the four current sources to bronze and profile the resulting tables."""
    lake = Lake.at(spark, lake_dir)
    sources = _current_sources(spark, data_dir, lake)
    bronze.full_load(spark, sources, lake)
    return bronze.profile(spark, lake, list(sources))


def incremental_load_bronze(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append new customers, products and sellers by id and newer items by date; count the appended rows per id."""
    lake = _bootstrap_lake(spark, data_dir, lake_dir, silver.RULES)
    appended = bronze.incremental_load(
        spark, _current_sources(spark, data_dir, lake), lake, "after_last_day"
    )
    ids = {
        entity: df.select(
            col(silver.RULES[entity].key).cast("string").alias("record_id")
        )
        for entity, df in appended.items()
    }
    return (
        union_with_source(ids, "entity")
        .groupBy("entity", "record_id")
        .agg(count("*").alias("rows_appended"))
    )


def incremental_load_inclusive(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append and return database items not yet in bronze that are dated on or after the high-water mark."""
    return _append_later_items(spark, data_dir, lake_dir, "from_last_day")


def reload_last_day(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append all items dated on or after the high-water mark, avoiding a join and leaving deduplication to silver."""
    return _append_later_items(spark, data_dir, lake_dir, "reload_last_day")


def append_new_items_by_key(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append and return all database items not yet in bronze, regardless of date."""
    return _append_later_items(spark, data_dir, lake_dir, "by_key")


def silver_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean order items into one typed row per item."""
    return _store_silver(spark, data_dir, lake_dir, "order_items")


def silver_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean customers into one typed row per customer."""
    return _store_silver(spark, data_dir, lake_dir, "customers")


def silver_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean products into one row per product."""
    return _store_silver(spark, data_dir, lake_dir, "products")


def silver_sellers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean sellers into one typed row per seller."""
    return _store_silver(spark, data_dir, lake_dir, "sellers")


def build_silver_layer(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild all four silver tables and reconcile their row counts with bronze."""
    lake = Lake.at(spark, lake_dir)
    read_raw = Tables.open(spark, data_dir).raw
    silver.build_silver(spark, read_raw, lake)
    return silver.reconcile_row_counts(spark, read_raw, lake)


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the user store's records into one row per user with an email address."""
    return silver.clean_users(Tables.open(spark, data_dir).raw("app_users"))


def sql_over_silver_views(
    spark: SparkSession, data_dir: str, statement: str = SALES_BY_SELLER_TYPE
) -> DataFrame:
    """Run SQL over the silver tables; by default, completed sales per seller type and category."""
    return silver.run_sql(spark, Tables.stored(spark, data_dir), statement)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales per day, shipping included."""
    return gold.daily_sales(Tables.open(spark, data_dir).items)


def commission_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the commission earned per product name."""
    tables = Tables.open(spark, data_dir)
    return gold.commission_by_product(gold.product_sales(tables.items, tables.products))


def completed_orders_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyers and their completed orders per city."""
    tables = Tables.open(spark, data_dir)
    return gold.completed_orders_by_city(tables.items, tables.customers)


def high_return_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products with more than half of their units refunded."""
    tables = Tables.open(spark, data_dir)
    return gold.high_return_products(gold.product_sales(tables.items, tables.products))


def below_average_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sellers with below-average sales."""
    tables = Tables.open(spark, data_dir)
    return gold.below_average_sellers(
        gold.product_sales(tables.items, tables.products), tables.sellers
    )


def publish_gold_reports(
    spark: SparkSession,
    data_dir: str,
    catalog_database: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Publish the five reports as managed catalog tables, and to a relational database if one is given."""
    catalog = publish.to_catalog(catalog_database or temporary_database(spark))
    extra_destinations = [publish.to_database(database)] if database else []
    publish.publish_reports(
        spark, Tables.stored(spark, data_dir), [catalog, *extra_destinations]
    )
    return gold.build_overview(publish.read_reports(spark, catalog))


def publish_external_reports(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    catalog_database: str | None = None,
) -> DataFrame:
    """Publish the five reports as external catalog tables in the lake's gold directory and return control totals."""
    lake = Lake.at(spark, lake_dir)
    catalog = publish.to_catalog(
        catalog_database or temporary_database(spark), f"{lake.root}/gold"
    )
    publish.publish_reports(spark, Tables.stored(spark, data_dir), [catalog])
    return gold.control_totals(publish.read_reports(spark, catalog))


def publish_reports_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database,
    table_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the five reports to a relational database and return the rows read back from it."""
    destination = publish.to_database(database, table_names)
    publish.publish_reports(spark, Tables.stored(spark, data_dir), [destination])
    return gold.build_overview(publish.read_reports(spark, destination))


def run_sources_to_gold(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    first_stage: str = "bronze",
) -> DataFrame:
    """Process the first extract through bronze and silver into the five gold tables and return their rows."""
    lake = Lake.at(spark, lake_dir)
    extracts = Extracts(spark, data_dir)
    stages = pipeline.STAGES[pipeline.STAGES.index(first_stage) :]
    pipeline.run(
        spark,
        {entity: extracts.source(entity) for entity in silver.RULES},
        lake,
        stages,
    )
    return _gold_overview(spark, lake)


def run_stream_to_gold(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the item stream, build the five gold tables from it and the current exports, and return their rows."""
    lake = Lake.at(spark, lake_dir)
    pipeline.run(spark, _current_sources(spark, data_dir, lake), lake)
    return _gold_overview(spark, lake)


def run_increment_to_gold(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load bronze incrementally, rebuild silver and the five gold tables, and return the gold rows."""
    lake = _bootstrap_lake(spark, data_dir, lake_dir, silver.RULES)
    pipeline.run(
        spark, _current_sources(spark, data_dir, lake), lake, item_rule="after_last_day"
    )
    return _gold_overview(spark, lake)


def run_corrections_to_gold(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    catalog_database: str | None = None,
) -> DataFrame:
    """Build a lake, upsert the later extracts, exports and messages, and return a snapshot of gold after each run."""
    lake = Lake.at(spark, lake_dir)
    extracts = Extracts(spark, data_dir)
    tables = Tables.open(spark, data_dir)
    extra_destinations = (
        [publish.to_catalog(catalog_database)] if catalog_database else []
    )
    topic_items = deduplicate_by_key(
        silver_items(extracts.item_topic().read(spark)),
        ["order_item_id"],
        ["msg_offset"],
    )
    increments = [
        {entity: tables.later(entity) for entity in ("order_items", "customers")},
        {
            entity: silver.RULES[entity].clean(extracts.csv_export(entity))
            for entity in ("products", "sellers")
        },
        {"order_items": topic_items},
    ]

    pipeline.run(
        spark,
        {entity: extracts.source(entity) for entity in silver.RULES},
        lake,
        also_publish_to=extra_destinations,
    )
    snapshots = {0: materialize(_gold_overview(spark, lake), "gold")}
    for run_no, increment in enumerate(increments, 1):
        pipeline.apply_corrections(spark, increment, lake, extra_destinations)
        snapshots[run_no] = materialize(_gold_overview(spark, lake), "gold")
    return union_with_source(snapshots, "run_no")


def erase_closed_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Erase customers missing from the later extract, retaining their sales, and count remaining rows per customer."""
    lake = _bootstrap_lake(spark, data_dir, lake_dir, [*silver.RULES, "order_headers"])
    if not lake.silver("customers").exists(spark):
        pipeline.run(spark, {}, lake, ["silver", "gold"])
    erasure.erase_closed_customers(
        lake, Extracts(spark, data_dir).table("customers_later")
    )
    return erasure.count_rows_per_customer(spark, lake)


def merge_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the later customer extract into the silver customers table."""
    merged, increment = _merge_later_extract(
        spark, data_dir, Lake.at(spark, lake_dir), "customers"
    )
    # This increment is a full extract that supersedes nearly every base row, so compact the table.
    merged.compact(spark)
    return _with_origin(merged, increment)


def merge_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected order items into the silver items table."""
    return _with_origin(
        *_merge_later_extract(spark, data_dir, Lake.at(spark, lake_dir), "order_items")
    )


def refresh_silver_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the first extract's items, append the later extract's recent items to bronze, and clean only that delta."""
    lake = _bootstrap_lake(spark, data_dir, lake_dir, ["order_items"])
    bronze_table = lake.bronze("order_items")
    silver_table = lake.silver("order_items")
    upkeep.refresh_silver(spark, bronze_table, silver.ORDER_ITEMS, silver_table)
    reload_last_day(spark, data_dir, lake.root)
    upkeep.refresh_silver(spark, bronze_table, silver.ORDER_ITEMS, silver_table)
    return silver_table.read(spark)


def customer_history(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    first_day: datetime.date = FIRST_EXTRACT_DAY,
    later_day: datetime.date = LATER_EXTRACT_DAY,
) -> DataFrame:
    """Maintain the SCD Type 2 customer history. Each subsequent extract needs its own ``later_day``."""
    tables = Tables.open(spark, data_dir)
    path = Lake.at(spark, lake_dir).history("customers")
    upkeep.record_extract(path, tables.customers, "customer_id", first_day)
    return upkeep.record_extract(
        path, tables.later("customers"), "customer_id", later_day
    ).read(spark)


def product_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the inserts, updates and deletes between the two product exports."""
    export_df = silver.PRODUCTS.clean(Extracts(spark, data_dir).csv_export("products"))
    return diff_snapshots(
        Tables.open(spark, data_dir).products, export_df, "product_id"
    )


def refresh_daily_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh daily sales for the dates affected by the later extract and return the report with previous totals."""
    lake = Lake.at(spark, lake_dir)
    items = _get_or_create_silver(spark, data_dir, lake, "order_items")
    report = lake.gold("daily_sales")
    upkeep.refresh_daily_sales(spark, items, report)
    _merge_later_extract(spark, data_dir, lake, "order_items")
    return upkeep.refresh_daily_sales(spark, items, report)


def enrich_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a denormalized table of all items with their product, seller and customer attributes."""
    tables = Tables.open(spark, data_dir)
    enriched_df = enrich.denormalize_items(
        tables.items, tables.customers, tables.products, tables.sellers
    )
    return Lake.at(spark, lake_dir).gold("enriched_order_items").store(enriched_df)


def _current_sources(
    spark: SparkSession, data_dir: str, lake: Lake
) -> dict[str, Source]:
    """Land the item stream and return the sources as of the later extract."""
    extracts = Extracts(spark, data_dir)
    run_stream_until_caught_up(spark, data_dir, lake.root, "landing")
    return {
        "order_items": LandedItems(lake.landing("order_items")),
        "customers": extracts.source("customers_later"),
        "products": DataFrameSource(extracts.csv_export("products")),
        "sellers": DataFrameSource(extracts.csv_export("sellers")),
    }


def _bootstrap_lake(
    spark: SparkSession, data_dir: str, lake_dir: str | None, entities: Collection[str]
) -> Lake:
    """Return the lake after loading any missing bronze tables for ``entities`` from the first extract."""
    lake = Lake.at(spark, lake_dir)
    extracts = Extracts(spark, data_dir)
    missing = [entity for entity in entities if not lake.bronze(entity).exists(spark)]
    bronze.full_load(
        spark, {entity: extracts.source(entity) for entity in missing}, lake
    )
    return lake


def _append_later_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None, rule: str
) -> DataFrame:
    lake = _bootstrap_lake(spark, data_dir, lake_dir, ["order_items"])
    source_df = Extracts(spark, data_dir).table("order_items_later")
    return bronze.append_new(
        source_df, lake.bronze("order_items"), bronze.ITEM_RULES[rule]
    )


def _store_silver(
    spark: SparkSession, data_dir: str, lake_dir: str | None, entity: str
) -> DataFrame:
    cleaned_df = silver.RULES[entity].clean(Tables.open(spark, data_dir).raw(entity))
    return Lake.at(spark, lake_dir).silver(entity).store(cleaned_df)


def _get_or_create_silver(
    spark: SparkSession, data_dir: str, lake: Lake, entity: str
) -> MergeOnReadTable:
    """Return the entity's silver table, creating it from the cleaned first extract if it does not exist."""
    table = lake.silver(entity)
    if not table.exists(spark):
        table.replace(Tables.open(spark, data_dir).cleaned(entity))
    return table


def _merge_later_extract(
    spark: SparkSession, data_dir: str, lake: Lake, entity: str
) -> tuple[MergeOnReadTable, DataFrame]:
    table = _get_or_create_silver(spark, data_dir, lake, entity)
    increment = materialize(Tables.open(spark, data_dir).later(entity), "increment")
    table.upsert(increment)
    return table, increment


def _with_origin(merged: MergeOnReadTable, increment: DataFrame) -> DataFrame:
    upserted_keys = increment.select(merged.key, lit("increment").alias("origin"))
    return join_on(
        merged.read(increment.sparkSession), upserted_keys, [merged.key], "left"
    ).fillna({"origin": "base"})


def _gold_overview(spark: SparkSession, lake: Lake) -> DataFrame:
    return gold.build_overview(publish.read_reports(spark, publish.to_lake(lake)))
