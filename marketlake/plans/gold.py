"""The five gold reports.

Items are pre-aggregated by join key before each join. Silver has one row per ID, so the result is the same, but
a product with a third of all items enters the join as one row, and name columns are not shuffled with the items.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from marketlake.functions.items import gross_amount, is_completed, is_refunded
from marketlake.functions.money import decimals_as_doubles, percent, total
from marketlake.operators.combine import union_with_source
from marketlake.plans.silver import Tables
from marketlake.workspace import materialize

HIGH_RETURN_PERCENT = 50


class Report(NamedTuple):
    """The names of a report's row label column and primary measure column."""

    label: str
    measure: str


REPORTS = {
    "daily_sales": Report("order_date", "total_sales"),
    "commission_by_product": Report("product_name", "total_commission"),
    "completed_orders_by_city": Report("city", "total_orders"),
    "high_return_products": Report("product_id", "return_rate"),
    "below_average_sellers": Report("shop_name", "total_sales"),
}


def daily_sales(items: DataFrame) -> DataFrame:
    """Sum sales per order date, including shipping and all statuses. Items with a null date form their own group."""
    return decimals_as_doubles(
        items.groupBy("order_date").agg(F.sum(gross_amount()).alias("total_sales"))
    )


def completed_orders_by_city(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customers with a completed purchase and their completed orders, per city.

    ``total_orders`` is the customer count, under the name dashboards expect; ``completed_orders`` is the order count.
    """
    per_customer = (
        items.filter(is_completed())
        .groupBy("customer_id")
        .agg(count_distinct("order_id").alias("orders"))
    )
    return (
        per_customer.join(customers, "customer_id")
        .groupBy("city")
        .agg(
            count("*").alias("total_orders"), F.sum("orders").alias("completed_orders")
        )
    )


def product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the name, seller and exact totals of each known product that has items. Three reports build on this."""
    totals = items.groupBy("product_id").agg(
        F.sum("line_total").alias("sales"),
        F.sum("quantity").alias("units"),
        F.sum("commission_amount").alias("commission"),
        total(when(is_refunded(), col("quantity"))).alias("refunded_units"),
        F.sum(when(is_refunded(), col("commission_amount"))).alias(
            "refunded_commission"
        ),
    )
    return totals.join(
        products.select("product_id", "product_name", "seller_id"), "product_id"
    )


def commission_by_product(per_product: DataFrame) -> DataFrame:
    """Sum commission per product name, combining products that share a name."""
    return decimals_as_doubles(
        per_product.groupBy("product_name").agg(
            F.sum("commission").alias("total_commission")
        )
    )


def high_return_products(
    per_product: DataFrame, threshold: float = HIGH_RETURN_PERCENT
) -> DataFrame:
    """Return products whose percentage of refunded units, rounded to two decimal places, exceeds ``threshold``.

    ``commission_lost`` is the product's total commission; ``refunded_commission`` covers only its refunded items.
    """
    return_rates = per_product.select(
        "product_id",
        "product_name",
        percent(col("refunded_units"), col("units")).alias("return_rate"),
        col("commission").alias("commission_lost"),
        "refunded_commission",
    )
    return decimals_as_doubles(return_rates.filter(col("return_rate") > threshold))


def below_average_sellers(per_product: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return shops whose sales, excluding shipping, are strictly below the mean of all sellers with sales."""
    per_seller = (
        per_product.groupBy("seller_id")
        .agg(F.sum("sales").alias("total_sales"))
        .join(sellers, "seller_id")
    )
    overall = per_seller.agg(
        struct(
            count("total_sales").alias("sellers"), F.sum("total_sales").alias("sales")
        )
    )
    # Multiplying instead of dividing keeps the comparison exact for a seller right at the mean.
    is_below_mean = (
        col("total_sales") * overall.scalar()["sellers"] < overall.scalar()["sales"]
    )
    return decimals_as_doubles(
        per_seller.filter(is_below_mean).select("shop_name", "total_sales")
    )


def build_reports(tables: Tables) -> dict[str, DataFrame]:
    """Build the five reports, keyed by name. Per-product totals are materialized once and shared by three of them."""
    per_product = materialize(
        product_sales(tables.items, tables.products), "product-sales"
    )
    return {
        "daily_sales": daily_sales(tables.items),
        "commission_by_product": commission_by_product(per_product),
        "completed_orders_by_city": completed_orders_by_city(
            tables.items, tables.customers
        ),
        "high_return_products": high_return_products(per_product),
        "below_average_sellers": below_average_sellers(per_product, tables.sellers),
    }


def build_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports into one DataFrame with ``report``, ``label`` and ``measure`` columns."""
    projections = {
        name: df.select(
            col(REPORTS[name].label).cast("string").alias("label"),
            col(REPORTS[name].measure).cast("double").alias("measure"),
        )
        for name, df in reports.items()
    }
    return union_with_source(projections, "report")


def control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each report's row count and primary measure total, for reconciling a published copy."""
    totals = {
        name: df.agg(
            count("*").alias("row_count"),
            total(col(REPORTS[name].measure).cast("decimal(38,2)")).alias(
                "measure_total"
            ),
        )
        for name, df in reports.items()
    }
    return decimals_as_doubles(union_with_source(totals, "report"))
