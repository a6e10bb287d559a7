"""Validate refund claims against order items. The help desk pays claims directly, so item statuses don't show them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, trim, when

from marketlake.functions.dates import day_column
from marketlake.functions.items import is_cancelled, is_refunded
from marketlake.functions.money import decimals_as_doubles
from marketlake.functions.text import lower_case
from marketlake.operators.dedup import deduplicate_by_key
from marketlake.operators.joins import lookup
from marketlake.workspace import materialize


def granted_claims(claims: DataFrame) -> DataFrame:
    """Return one row per claim id with any Granted version (ignoring case and padding), as that version was paid."""
    is_granted = col("claim_id").isNotNull() & (
        lower_case(trim("decision")) == "granted"
    )
    granted_df = claims.filter(is_granted).withColumn(
        "claim_date", day_column(claims, "claim_date")
    )
    return deduplicate_by_key(
        granted_df.select("claim_id", "order_item_id", "claim_date"), ["claim_id"]
    )


def find_invalid_grants(claims: DataFrame, items: DataFrame) -> DataFrame:
    """Return incorrectly granted claims, with the first failed check in ``finding``.

    If an item has multiple claims, the earliest is treated as the original, with ties broken by the smallest id.
    Claims with a null date sort after the others, and claims dated before the order sort last.
    """
    granted_df = materialize(granted_claims(claims), "claims")
    item_details = items.select(
        "order_item_id", "customer_id", "order_date", "item_status", "line_total"
    )
    joined_df = materialize(
        lookup(
            granted_df,
            item_details.withColumn("is_known", lit(True)),
            "order_item_id",
            "left",
        ),
        "claims",
    )

    is_before_order = col("claim_date") < col("order_date")
    sort_key = struct(
        is_before_order.eqNullSafe(True), isnull("claim_date"), "claim_date", "claim_id"
    )
    claims_by_item = joined_df.filter("is_known").groupBy("order_item_id")
    first_claims = claims_by_item.agg(
        F.min(sort_key).claim_id.alias("first_claim_id"), count("*").alias("claims")
    )
    finding = (
        when(col("is_known").isNull(), "unknown_item")
        .when(is_refunded(), "already_refunded")
        .when(is_cancelled(), "cancelled_item")
        .when(is_before_order, "before_order")
        .when(col("claim_id") != col("first_claim_id"), "repeated_claim")
    )
    findings_df = lookup(
        joined_df, first_claims.filter(col("claims") > 1), "order_item_id", "left"
    ).select(
        "claim_id",
        "order_item_id",
        "customer_id",
        "claim_date",
        finding.alias("finding"),
        "line_total",
    )
    return decimals_as_doubles(findings_df.dropna(subset="finding"))
