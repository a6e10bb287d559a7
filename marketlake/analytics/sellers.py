"""Seller analytics: sales, fees, activity and linked accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    unix_date,
    when,
)

from marketlake.functions.items import is_completed, is_refunded, order_month
from marketlake.functions.money import decimals_as_doubles, total
from marketlake.functions.text import email_address, phone_digits
from marketlake.operators.components import connected_components, shared_link_edges
from marketlake.operators.joins import lookup
from marketlake.operators.profile import SKETCH_BITS

IDLE_AFTER_DAYS = 90


def sales_trend(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute sales per seller and selling day, with a rolling sum over seven calendar days and a running total."""
    dated_items = items.dropna(subset=["order_date"])
    per_product = dated_items.groupBy("product_id", "order_date").agg(
        total("line_total").alias("day_sales")
    )
    seller_window = Window.partitionBy("seller_id").orderBy("day_number")
    per_seller = _aggregate_by_seller(per_product, products, sellers, ["order_date"])
    trend = per_seller.withColumn("day_number", unix_date("order_date"))
    return decimals_as_doubles(
        trend.select(
            "seller_id",
            "order_date",
            "day_sales",
            F.sum("day_sales")
            .over(seller_window.rangeBetween(-6, Window.currentRow))
            .alias("week_sales"),
            F.sum("day_sales").over(seller_window).alias("running_sales"),
        )
    )


def monthly_statement(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute completed sales, refunded sales, fees on completed sales and the net amount per seller and month."""
    settled_items = items.filter(is_completed() | is_refunded())
    per_product = settled_items.groupBy("product_id", order_month()).agg(
        F.sum(when(is_completed(), col("line_total"))).alias("completed_sales"),
        F.sum(when(is_refunded(), col("line_total"))).alias("refunded_sales"),
        F.sum(when(is_completed(), col("commission_amount"))).alias("commission"),
        F.sum(when(is_completed(), col("maintenance_amount"))).alias("maintenance"),
    )
    net_amount = col("completed_sales") - col("commission") - col("maintenance")
    statement = _aggregate_by_seller(per_product, products, sellers, ["order_month"])
    return decimals_as_doubles(statement.withColumn("net_amount", net_amount))


def estimate_distinct_buyers(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Count each seller's completed items that have a customer id, and estimate distinct buyers with HyperLogLog."""
    purchases = items.filter(is_completed() & (col("customer_id") != "")).select(
        "product_id", "customer_id"
    )
    buyer_estimate = hll_sketch_estimate(hll_sketch_agg("customer_id", SKETCH_BITS))
    return (
        lookup(purchases, products.select("product_id", "seller_id"), "product_id")
        .groupBy("seller_id")
        .agg(count("*").alias("item_count"), buyer_estimate.alias("buyers"))
        .join(sellers.select("seller_id"), "seller_id")
    )


def find_idle_sellers(
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    min_idle_days: int = IDLE_AFTER_DAYS,
) -> DataFrame:
    """Find active sellers with no completed sale ever, or none for ``min_idle_days`` as of the latest order date."""
    last_sales = (
        items.filter(is_completed())
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_sale_date"))
    )
    per_seller = (
        products.join(last_sales, "product_id", "left")
        .groupBy("seller_id")
        .agg(
            count("*").alias("product_count"),
            F.max("last_sale_date").alias("last_sale_date"),
        )
    )
    as_of_date = items.agg(F.max("order_date")).scalar()
    return (
        sellers.filter(col("status") == "Active")
        .join(per_seller, "seller_id", "left")
        .select(
            "seller_id",
            "shop_name",
            coalesce("product_count", lit(0)).alias("product_count"),
            "last_sale_date",
            datediff(as_of_date, "last_sale_date").alias("idle_days"),
        )
        .filter(col("last_sale_date").isNull() | (col("idle_days") >= min_idle_days))
    )


def linked_accounts(sellers: DataFrame) -> DataFrame:
    """Assign every seller to a connected component of accounts linked by a shared email or phone number."""
    contacts = array(email_address(col("email")), phone_digits(col("contact_phone")))
    links = sellers.select(
        col("seller_id").alias("node"), explode(contacts).alias("link")
    ).dropna()
    components = connected_components(shared_link_edges(links)).toDF(
        "seller_id", "group_id"
    )

    seller_groups = sellers.join(components, "seller_id", "left").select(
        "seller_id", coalesce("group_id", "seller_id").alias("group_id")
    )
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    return lookup(
        seller_groups, group_sizes, "group_id", "left", skew_of=components
    ).fillna({"group_size": 1})


def _aggregate_by_seller(
    per_product: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    period_columns: Sequence[str],
) -> DataFrame:
    """Sum product-level metrics by seller and period, dropping unknown products and sellers."""
    metric_columns = [
        name
        for name in per_product.columns
        if name not in ("product_id", *period_columns)
    ]
    return (
        per_product.join(products.select("product_id", "seller_id"), "product_id")
        .groupBy("seller_id", *period_columns)
        .agg(*(total(name).alias(name) for name in metric_columns))
        .join(sellers.select("seller_id"), "seller_id")
    )
