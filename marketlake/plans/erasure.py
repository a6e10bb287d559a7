"""Erasure of customers deleted from the source, which insert-only loads would otherwise retain indefinitely."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from marketlake.operators.combine import union_with_source
from marketlake.operators.joins import lookup
from marketlake.plans import pipeline
from marketlake.plans.lake import Lake
from marketlake.session import run_concurrently
from marketlake.sources.parquet import ParquetTable
from marketlake.workspace import materialize

KEY = "customer_id"
PURCHASE_ENTITIES = ("order_items", "order_headers")


def erase_closed_customers(lake: Lake, current_customers: DataFrame) -> None:
    """Delete customers missing from a full snapshot from bronze, silver and gold, while keeping their sales.

    Their purchases are kept with a null customer ID. A snapshot with no IDs is treated as a failed extract and deletes
    nothing. The customers table is rewritten last in bronze, so a rerun after an interruption finds the same customers.
    Landing, streaming and history tables are outside the three layers and are not modified.
    """
    spark = current_customers.sparkSession
    customers = lake.bronze("customers")
    purchase_tables = [
        table for table in map(lake.bronze, PURCHASE_ENTITIES) if table.exists(spark)
    ]
    for table in (customers, *purchase_tables):
        table.recover(spark)
    stored_ids, current_ids = (
        df.select(KEY).dropna().distinct()
        for df in (customers.read(spark), current_customers)
    )
    closed_ids = materialize(stored_ids.join(current_ids, KEY, "left_anti"), "closed")

    def anonymise(table: ParquetTable) -> None:
        flagged = lookup(
            table.read(spark), closed_ids.withColumn("_closed", lit(True)), KEY, "left"
        )
        table.replace(
            flagged.withColumn(KEY, when(col("_closed").isNull(), col(KEY))).drop(
                "_closed"
            )
        )

    if not (current_ids.isEmpty() or closed_ids.isEmpty()):
        run_concurrently(spark, anonymise, purchase_tables)
        customers.replace(lookup(customers.read(spark), closed_ids, KEY, "left_anti"))
    pipeline.run(spark, {}, lake, ["silver", "gold"])


def count_rows_per_customer(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count rows per customer ID, including null, in every bronze and silver table that references customers."""
    layers = {
        "bronze": {
            entity: lake.bronze(entity) for entity in ("customers", *PURCHASE_ENTITIES)
        },
        "silver": {
            entity: lake.silver(entity) for entity in ("customers", "order_items")
        },
    }
    ids = {
        layer: union_with_source(
            {entity: table.read(spark).select(KEY) for entity, table in tables.items()},
            "entity",
        )
        for layer, tables in layers.items()
    }
    return (
        union_with_source(ids, "layer")
        .groupBy("layer", "entity", KEY)
        .agg(count("*").alias("row_count"))
    )
