"""Data quality jobs. ``data_dir`` is a directory of extracts, or a lake whose bronze layer has the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from marketlake.functions.dates import day_column
from marketlake.operators.combine import upsert_by_key, union_with_source
from marketlake.operators.profile import approx_profile
from marketlake.plans.silver import ORDER_ITEMS, RULES, Tables
from marketlake.quality import claims, feeds, partitions, reconcile, rules


def validate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the silver items that would distort reports, with one row per rule violation."""
    return rules.find_rule_violations(Tables.open(spark, data_dir).items)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose duplicate raw rows conflict, meaning that deduplication discards information."""
    read_raw = Tables.open(spark, data_dir).raw
    return union_with_source(
        {
            name: rules.find_conflicting_versions(read_raw(name), rule.key)
            for name, rule in RULES.items()
        },
        "entity",
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned product, customer and seller foreign keys, whose rows are excluded from reports."""
    tables = Tables.open(spark, data_dir)
    return rules.find_orphaned_keys(
        tables.items, tables.customers, tables.products, tables.sellers
    )


def approx_profile_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw item column by month to detect drops in a feed's completeness or cardinality."""
    items = Tables.open(spark, data_dir).raw("order_items")
    return approx_profile(
        items, trunc(day_column(items, "order_date"), "month").alias("order_month")
    )


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in item messages, since decoding ignores new or retyped fields."""
    return feeds.profile_schema_drift(Tables.open(spark, data_dir).raw("item_messages"))


def items_missed_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items in the later extract that a date cutoff would miss or load twice."""
    read_raw = Tables.open(spark, data_dir).raw
    return feeds.analyze_cutoff_impact(
        read_raw("order_items_later"), read_raw("order_items")
    )


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of days between an item's order date and its first arrival on the topic."""
    return feeds.arrival_delay_distribution(
        Tables.open(spark, data_dir).raw("item_messages")
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load, idle gaps, late records and clock skew for each topic partition."""
    return partitions.daily_health(Tables.open(spark, data_dir).raw("topic_records"))


def thin_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order dates with unusually few or no items, which may indicate a partial load."""
    return feeds.find_low_volume_days(Tables.open(spark, data_dir).items)


def reconcile_stream_with_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items that differ between the stream and the two merged database extracts."""
    read_raw = Tables.open(spark, data_dir).raw
    initial_items, later_items = (
        ORDER_ITEMS.typed(read_raw(name))
        for name in ("order_items", "order_items_later")
    )
    return reconcile.stream_against_database(
        upsert_by_key(initial_items, later_items, [ORDER_ITEMS.key]),
        read_raw("item_messages"),
    )


def reconcile_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amount paid for each order with the sum of its items."""
    tables = Tables.open(spark, data_dir)
    return reconcile.reconcile_payments_with_items(
        tables.items, tables.raw("order_headers")
    )


def audit_refund_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims that the help desk paid for items that were unknown, not yet sold or already refunded."""
    tables = Tables.open(spark, data_dir)
    return claims.find_invalid_grants(tables.raw("refund_claims"), tables.items)


def backfill_items_from_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing customer IDs and order dates on items from their order headers."""
    tables = Tables.open(spark, data_dir)
    return reconcile.backfill_from_headers(tables.items, tables.raw("order_headers"))
