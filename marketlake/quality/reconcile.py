"""Reconcile and backfill order items using other sources for the same orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from marketlake.functions.dates import day_column, utc_day
from marketlake.functions.money import decimals_as_doubles, to_money, total
from marketlake.functions.text import empty_as_null
from marketlake.operators.changes import join_snapshots
from marketlake.operators.dedup import deduplicate_by_key
from marketlake.operators.joins import lookup
from marketlake.streaming.messages import silver_items


def stream_against_database(
    database_items: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return items that differ between the database and the latest messages, with each side's status and total.

    An item found only in the database is reported as missing only if it is no older than the first message.
    """
    key = "order_item_id"
    compare_columns = ("item_status", "line_total")
    stream_items = deduplicate_by_key(
        silver_items(messages, compare_columns), [key], ["msg_offset"]
    ).select(key, *compare_columns)
    stream_start_date = messages.agg(utc_day(F.min("msg_time"))).scalar()

    database_row = col("old")
    stream_row = col("new")
    finding = (
        when(database_row.isNull(), "missing_in_database")
        .when(
            stream_row.isNull(),
            when(database_row["order_date"] >= stream_start_date, "missing_in_stream"),
        )
        .when(database_row.dropFields("order_date") != stream_row, "differs")
    )
    return (
        join_snapshots(
            database_items.select(key, *compare_columns, "order_date"),
            stream_items,
            key,
        )
        .select(
            key,
            finding.alias("finding"),
            database_row["item_status"].alias("database_status"),
            stream_row["item_status"].alias("stream_status"),
            database_row["line_total"].alias("database_total"),
            stream_row["line_total"].alias("stream_total"),
        )
        .dropna(subset=["finding"])
    )


def reconcile_payments_with_items(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Return orders with no header, no items, or an amount paid that differs from the sum of their items."""
    order_totals = items.groupBy("order_id").agg(
        (total("line_total") + total("shipping_fee_item")).alias("items_total")
    )
    payments = (
        headers.dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(
            F.max(to_money(col("amount_paid"))).alias("amount_paid"),
            count("*").alias("headers"),
        )
    )
    finding = (
        when(col("headers").isNull(), "no_header")
        .when(col("items_total").isNull(), "no_items")
        .when(~col("amount_paid").eqNullSafe(col("items_total")), "amount_differs")
    )
    joined_df = order_totals.join(payments, "order_id", "full")
    orders = joined_df.select(
        "order_id", finding.alias("finding"), "items_total", "amount_paid"
    )
    return decimals_as_doubles(orders.dropna(subset=["finding"]))


def backfill_from_headers(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Return all items, with missing customer IDs and order dates backfilled from their order headers."""
    header_values = headers.groupBy("order_id").agg(
        F.max(empty_as_null(col("customer_id"))).alias("header_customer"),
        F.max(day_column(headers, "order_date")).alias("header_date"),
    )
    item_customer = col("customer_id")
    item_date = col("order_date")
    customer = coalesce(empty_as_null(item_customer), "header_customer", item_customer)
    date = coalesce(item_date, "header_date")
    is_repaired = ~(customer.eqNullSafe(item_customer) & date.eqNullSafe(item_date))

    # Few items have missing values, so join only those.
    items = items.select("order_item_id", "order_id", "customer_id", "order_date")
    needs_backfill = empty_as_null(item_customer).isNull() | item_date.isNull()
    backfilled_items = lookup(
        items.filter(needs_backfill), header_values, "order_id", "left"
    ).select(
        "order_item_id",
        "order_id",
        customer.alias("customer_id"),
        date.alias("order_date"),
        is_repaired.alias("repaired"),
    )
    return (
        items.filter(~needs_backfill)
        .withColumn("repaired", lit(False))
        .unionByName(backfilled_items)
    )
