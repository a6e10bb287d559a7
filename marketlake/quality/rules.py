"""Row-level validation, duplicate and referential integrity checks for stored tables."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, explode, struct, when

from marketlake.functions.money import decimals_as_doubles, total
from marketlake.functions.text import empty_as_null
from marketlake.operators.combine import union_with_source
from marketlake.operators.joins import lookup
from marketlake.schemas import CANCELLED, COMPLETED, REFUNDED, quoted

# Unit prices are stored to the cent, so a line's total may be off by this much per unit.
TOLERANCE_PER_UNIT = Decimal("0.01")


def item_rules() -> dict[str, Column]:
    """Return the violation condition for each silver item rule. A null result is not a violation."""
    quantity = col("quantity").cast("decimal(10,0)")
    deviation = F.abs(col("line_total") - quantity * col("unit_price_after_discount"))
    status = col("item_status")
    return {
        "missing_customer": empty_as_null(col("customer_id")).isNull(),
        "missing_date": col("order_date").isNull(),
        "missing_amount": col("line_total").isNull()
        | col("shipping_fee_item").isNull(),
        "unknown_status": status.isNull()
        | ~status.isin(COMPLETED, CANCELLED, REFUNDED),
        "bad_quantity": quantity < 1,
        "bad_discount": ~col("discount_percent").between(0, 100),
        "total_mismatch": deviation > F.abs(quantity) * TOLERANCE_PER_UNIT,
        "reversed_delivery": col("estimated_delivery_end")
        < col("estimated_delivery_start"),
    }


def find_rule_violations(items: DataFrame) -> DataFrame:
    """Return one row per item and violated rule, evaluating all rules in a single pass."""
    violations = array(
        *(when(condition, name) for name, condition in item_rules().items())
    )
    return items.select("order_item_id", explode(violations).alias("rule_name")).dropna(
        subset=["rule_name"]
    )


def find_conflicting_versions(df: DataFrame, key: str) -> DataFrame:
    """Return keys with conflicting raw rows, along with their row count, version count and differing columns.

    Duplicates are identified from the key column alone, so only rows with a duplicate key are compared in full.
    """
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    duplicate_rows = lookup(df, duplicate_keys, key, "left_semi")
    versions = duplicate_rows.groupBy(*map(quoted, df.columns)).agg(
        count("*").alias("_copies")
    )

    def flag_conflicting_column(name: str) -> Column:
        value = struct(quoted(name))
        return when(F.min(value) != F.max(value), name)

    return (
        versions.groupBy(col(key).cast("string").alias("record_id"))
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("version_count"),
            concat_ws(
                ",",
                *(flag_conflicting_column(name) for name in df.columns if name != key)
            ).alias("differing_columns"),
        )
        .filter(col("version_count") > 1)
    )


def find_orphaned_keys(
    items: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return orphaned foreign keys per relationship, with their row counts and the sales excluded from reports."""

    def aggregate_items_by(key: str) -> DataFrame:
        return items.groupBy(key).agg(
            count("*").alias("referring_rows"),
            total("line_total").alias("sales_affected"),
        )

    def find_unmatched(
        totals: DataFrame, dimension_df: DataFrame, key: str
    ) -> DataFrame:
        return totals.join(dimension_df, key, "left_anti").withColumnRenamed(
            key, "missing_id"
        )

    product_totals = aggregate_items_by("product_id")
    seller_totals = (
        products.join(product_totals, "product_id", "left")
        .groupBy("seller_id")
        .agg(
            count("*").alias("referring_rows"),
            total("sales_affected").alias("sales_affected"),
        )
    )
    orphans_by_relationship = {
        "item_product": find_unmatched(product_totals, products, "product_id"),
        "item_customer": find_unmatched(
            aggregate_items_by("customer_id"), customers, "customer_id"
        ),
        "product_seller": find_unmatched(seller_totals, sellers, "seller_id"),
    }
    return decimals_as_doubles(union_with_source(orphans_by_relationship, "link"))
